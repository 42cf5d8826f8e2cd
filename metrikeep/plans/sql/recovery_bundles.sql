SELECT host, count(*) AS n_items,
    e'#!/bin/bash\n\n' || string_agg(
        '# ' || name || e'\n' || coalesce(value_text || e'\n', '') || e'\n', '' ORDER BY t.itemid
    ) AS script
FROM {{tagged_items}} t
LEFT JOIN {{latest_values}} v ON v.itemid = t.itemid AND series = 'history_text'
GROUP BY host
