-- uses: page_records
SELECT page_id, pos, id, name, industry, @cents(revenue) AS annual_revenue, @whole(staff) AS employees,
       @instant(created) AS created_date, @instant(modified) AS modified_date
FROM (
    SELECT page_id, pos, record ->> 'Id' AS id, record ->> 'Name' AS name, record ->> 'Industry' AS industry,
           record ->> 'AnnualRevenue' AS revenue, record ->> 'Employees' AS staff,
           record ->> 'CreatedDate' AS created, record ->> 'ModifiedDate' AS modified
    FROM page_records WHERE object_name = 'Account'
)
