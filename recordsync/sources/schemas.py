"""Declared schemas of the synchronised objects and their log tables."""

# Maps each object name to the table that holds its records.
OBJECT_TABLES = {
    "Account": "accounts",
    "Contact": "contacts",
    "Opportunity": "opportunities",
}

# The service's result for a single record in a batch.
RESULT_TYPE = "struct<success: boolean, id: string, errors: array<struct<message: string, code: string>>>"
RESULTS_TYPE = f"array<{RESULT_TYPE}>"

TABLE_SCHEMAS = {
    "accounts": """
        id string, name string, parent_id string, external_key string, industry string,
        annual_revenue decimal(18,2), employees bigint, is_active boolean, description string,
        created_date timestamp, modified_date timestamp""",
    "accounts_before": """
        id string, name string, industry string, annual_revenue decimal(18,2),
        created_date timestamp, modified_date timestamp""",
    "contacts": """
        id string, account_id string, first_name string, last_name string, email string,
        phone string, birthdate date, call_time string, description string,
        created_date timestamp, modified_date timestamp""",
    "opportunities": """
        id string, account_id string, name string, stage string, amount decimal(18,2),
        probability double, close_date date, created_date timestamp, modified_date timestamp""",
    "object_describes": """
        describe_id bigint, object_name string, described_at timestamp,
        fields array<struct<
            name: string, type: string, length: int, precision: int, scale: int, required: boolean>>""",
    "result_pages": """
        page_id bigint, extract_id bigint, query_id bigint, object_name string, page_no int,
        fetched_at timestamp, body string""",
    "service_pages": "page_id bigint, first_created timestamp, last_created timestamp, body string",
    "account_feed": """
        row_id bigint, id string, external_key string, parent_key string, name string,
        industry string, annual_revenue decimal(18,2), employees string, changed_at string,
        received_at timestamp""",
    "load_jobs": "load_id bigint, operation string, batch_size int, submitted_at timestamp",
    "load_rows": """
        row_id bigint, load_id bigint, id string, account_id string, first_name string,
        last_name string, email string, phone string, birthdate string, description string""",
    "bulk_results": f"""
        response_id bigint, load_id bigint, attempt int, batch_no int, sent_at timestamp,
        received_at timestamp, fault string, results {RESULTS_TYPE}""",
}
