, feed_outcomes AS (
  SELECT fetch_id, url, status_code, fetched_at, body,
    CASE WHEN status_code <> 200 THEN 'http_error'
         WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')), true)
         THEN 'loaded' ELSE 'malformed' END AS outcome
  FROM loan_feed
),
feed_objects AS (
  SELECT fetch_id, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS obj
  FROM (SELECT fetch_id, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
        FROM feed_outcomes WHERE outcome = 'loaded')
),
feed_rows AS (
  SELECT fetch_id, fetched_at, pos,
    obj ->> 'Application_ID' AS application_id, obj ->> 'Application_Status' AS application_status,
    CASE WHEN regexp_full_match(trim(obj ->> 'Credit_History'), '[+-]?[0-9]+') THEN CAST(trim(obj ->> 'Credit_History') AS BIGINT) END AS credit_history,
    obj ->> 'Dependents' AS dependents, obj ->> 'Education' AS education, obj ->> 'Gender' AS gender,
    obj ->> 'Income' AS income, obj ->> 'Married' AS married, obj ->> 'Property_Area' AS property_area,
    obj ->> 'Self_Employed' AS self_employed,
    CASE WHEN regexp_full_match(trim(obj ->> 'Loan_Term_Months'), '[+-]?[0-9]+') THEN CAST(trim(obj ->> 'Loan_Term_Months') AS BIGINT) END AS loan_term_months,
    obj ->> 'Notes' AS notes
  FROM feed_objects
)
