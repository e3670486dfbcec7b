-- uses: contact_groups
SELECT id, keep_id, group_size FROM contact_groups
