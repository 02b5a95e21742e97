WITH fields AS (
    SELECT DISTINCT contract_name, position, field_name, spark_type FROM contract_fields
), names AS (
    SELECT DISTINCT contract_name FROM fields
), pairs AS (
    SELECT a.contract_name AS contract_a, b.contract_name AS contract_b
    FROM names a JOIN names b ON a.contract_name < b.contract_name
), field_names AS (
    SELECT p.contract_a, p.contract_b, f.field_name
    FROM pairs p JOIN fields f ON f.contract_name IN (p.contract_a, p.contract_b)
    GROUP BY ALL
)
SELECT n.contract_a, n.contract_b, n.field_name,
       CASE WHEN b.position IS NULL THEN 'only_a'
            WHEN a.position IS NULL THEN 'only_b'
            WHEN a.spark_type <> b.spark_type THEN 'type_changed'
            WHEN a.position <> b.position THEN 'moved'
            ELSE 'same' END AS status,
       CAST(a.position AS INTEGER) AS position_a, a.spark_type AS type_a,
       CAST(b.position AS INTEGER) AS position_b, b.spark_type AS type_b
FROM field_names n
LEFT JOIN fields a ON a.contract_name = n.contract_a AND a.field_name = n.field_name
LEFT JOIN fields b ON b.contract_name = n.contract_b AND b.field_name = n.field_name
