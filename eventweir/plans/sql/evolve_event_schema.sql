WITH {{stored}},
{{json_records}}
SELECT 'json' AS origin, {{fields}}, currency, quantity, channel FROM records
UNION ALL
SELECT 'stored', {{fields}}, NULL, NULL, NULL FROM stored
