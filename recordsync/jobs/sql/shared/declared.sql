-- uses: latest_entries
SELECT object_name, entry FROM latest_entries WHERE entry.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_name, entry.name ORDER BY pos DESC) = 1
