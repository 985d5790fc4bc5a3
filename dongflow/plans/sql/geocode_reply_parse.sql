-- needs:
WITH docs AS (
    SELECT *,
           json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
           list_filter(TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.documents') AS JSON[]),
                       lambda d: json_extract_string(d, '$.region_type') = 'H')[1] AS h
    FROM geocode_replies
),
coded AS (
    SELECT *,
           regexp_replace(json_extract_string(h, '$.code'), '^\s+|\s+$', '', 'g') AS code,
           coalesce(regexp_replace(json_extract_string(h, '$.region_3depth_name'), '^\s+|\s+$', '', 'g'), '') AS region_name
    FROM docs
),
judged AS (
    SELECT *,
           CASE WHEN status_code <> 200 THEN 'error_status'
                WHEN NOT coalesce(is_object, false) THEN 'bad_body'
                WHEN h IS NULL THEN 'no_h_document'
                WHEN coalesce(length(code), 0) < 8 THEN 'short_code'
                ELSE 'ok' END AS outcome
    FROM coded
)
SELECT station_name, line_name, request_x, request_y, status_code, fetched_at, outcome,
       CASE WHEN outcome = 'ok' THEN substr(code, 1, 8) END AS dong_code,
       CASE WHEN outcome = 'ok' THEN region_name END AS dong_name
FROM judged
