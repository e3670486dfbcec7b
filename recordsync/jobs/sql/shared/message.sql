coalesce(array_to_string([coalesce(e.message, 'Unknown error') FOR e IN $value], '; '), '')
