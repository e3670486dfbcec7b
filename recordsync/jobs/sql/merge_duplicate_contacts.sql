-- uses: contact_groups
SELECT id, merged.group_size, needs_review,
       concat_ws(',',
           if(kept.account_id IS NULL AND merged.account_id IS NOT NULL, 'account_id', NULL),
           if(kept.first_name IS NULL AND merged.first_name IS NOT NULL, 'first_name', NULL),
           if(kept.last_name IS NULL AND merged.last_name IS NOT NULL, 'last_name', NULL),
           if(kept.email IS NULL AND merged.email IS NOT NULL, 'email', NULL),
           if(kept.phone IS NULL AND merged.phone IS NOT NULL, 'phone', NULL),
           if(kept.birthdate IS NULL AND merged.birthdate IS NOT NULL, 'birthdate', NULL)) AS filled_fields,
       coalesce(kept.account_id, merged.account_id) AS account_id,
       coalesce(kept.first_name, merged.first_name) AS first_name,
       coalesce(kept.last_name, merged.last_name) AS last_name,
       coalesce(kept.email, merged.email) AS email,
       coalesce(kept.phone, merged.phone) AS phone,
       coalesce(kept.birthdate, merged.birthdate) AS birthdate
FROM (
    SELECT keep_id AS id, count(*) AS group_size, count(DISTINCT @normal(last_name)) > 1 AS needs_review,
           any_value(account_id ORDER BY modified_date DESC, contacts.id DESC) AS account_id,
           any_value(first_name ORDER BY modified_date DESC, contacts.id DESC) AS first_name,
           any_value(last_name ORDER BY modified_date DESC, contacts.id DESC) AS last_name,
           any_value(email ORDER BY modified_date DESC, contacts.id DESC) AS email,
           any_value(phone ORDER BY modified_date DESC, contacts.id DESC) AS phone,
           any_value(birthdate ORDER BY modified_date DESC, contacts.id DESC) AS birthdate
    FROM contacts JOIN contact_groups USING (id)
    GROUP BY keep_id HAVING count(*) > 1
) merged JOIN contacts kept USING (id)
