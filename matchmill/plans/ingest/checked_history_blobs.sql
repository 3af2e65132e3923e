-- Every history blob with its ids and the reason against it, null if it is a list of strings.
SELECT blob_name, landed_at, payload, json_extract_string(doc, '$[*]') AS ids,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'ARRAY' OR NOT list_has_all(['VARCHAR'], json_type(doc, '$[*]')) THEN 'bad_shape'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM history_blobs)
