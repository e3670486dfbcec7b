-- uses: latest_entries
SELECT object_name, pos, entry.name AS field_name, entry.type AS field_type, entry.length AS field_length,
       entry.precision AS field_precision, entry.scale AS field_scale, entry.required AS required
FROM latest_entries
