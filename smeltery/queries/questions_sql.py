"""The front-end reports in DuckDB SQL."""

QUESTIONS = "SELECT DISTINCT ON (request_id) * FROM chat_requests WHERE action = 'query' AND user_message != ''"


def is_json_object_sql(text: str) -> str:
    """Return SQL that checks if ``text`` is a single JSON object. DuckDB also accepts NaN and trailing commas."""
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def _json_string_field_sql(name: str) -> str:
    return f"if(json_type(parsed, '$.{name}') = 'VARCHAR', parsed ->> '$.{name}', NULL)"


def _word_counts_sql(source_sql: str, key: str, text: str) -> str:
    return rf"""
        SELECT {key}, (('0x' || left(md5(word), 8))::BIGINT % 256)::INTEGER AS bucket, count(*)::FLOAT AS weight
        FROM (SELECT {key}, unnest(regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')) AS word FROM ({source_sql}))
        GROUP BY ALL"""


def _with_norm_sql(source_sql: str, key: str) -> str:
    return f"""
        SELECT {key}, list_transform(embedding, lambda x: coalesce(x::DOUBLE, 0)) AS v,
               if(embedding IS NULL, NULL, sqrt(coalesce(list_sum(list_transform(v, lambda x: x * x)), 0))) AS norm
        FROM (SELECT {key}, if(list_bool_or(list_transform(embedding, lambda x: NOT isfinite(x))), NULL, embedding)
              AS embedding FROM ({source_sql}))"""


def _top_two_sql(scores_sql: str) -> str:
    return f"""
        SELECT request_id,
               row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, example_id)::INTEGER AS place,
               example_id, score
        FROM ({scores_sql}) WHERE score IS NOT NULL QUALIFY place <= 2"""


CLASSIFY_REQUESTS = """
    SELECT DISTINCT request_id,
           CASE WHEN action = 'etl' THEN 'etl' WHEN action = 'query' AND user_message != '' THEN 'query'
                ELSE 'invalid' END AS route,
           if(route = 'invalid', 400, 200) AS status_code,
           if(route = 'invalid', 'Invalid action or missing user_message', NULL) AS reply
    FROM chat_requests"""

APPROX_FREQUENT_QUESTIONS = f"""
    SELECT lower(trim(user_message, ' ')) AS wording, count(*) AS approx_count,
           (sum(count(*)) OVER ())::BIGINT AS total_questions
    FROM ({QUESTIONS}) GROUP BY wording QUALIFY approx_count * 200 >= total_questions"""

EMBED_TEXT = _word_counts_sql(QUESTIONS, "request_id", "user_message")

COSINE_SCORES = f"""
    SELECT request_id, example_id,
           if(q.norm * e.norm = 0, 0,
              list_sum(list_transform(list_zip(q.v, e.v), lambda pair: pair[1] * pair[2])) / (q.norm * e.norm)) AS score
    FROM ({_with_norm_sql(QUESTIONS, "request_id")}) q, ({_with_norm_sql("FROM prompt_examples", "example_id")}) e"""

TOP_K_SIMILAR = _top_two_sql(COSINE_SCORES)

RETRIEVE_EXAMPLES_BY_TEXT = _top_two_sql(f"""
    WITH q AS (SELECT *, weight / sqrt(sum(weight::DOUBLE * weight) OVER (PARTITION BY request_id)) AS unit
               FROM ({EMBED_TEXT})),
         e AS (SELECT *, weight / sqrt(sum(weight::DOUBLE * weight) OVER (PARTITION BY example_id)) AS unit
               FROM ({_word_counts_sql("FROM prompt_examples", "example_id", "example_input_question")})),
         shared AS (SELECT request_id, example_id, sum(q.unit * e.unit) AS dot
                    FROM q JOIN e USING (bucket) GROUP BY ALL)
    SELECT request_id, example_id, coalesce(dot, 0) AS score
    FROM (SELECT request_id, example_id FROM ({QUESTIONS}), prompt_examples)
         LEFT JOIN shared USING (request_id, example_id)""")

EXAMPLE_USAGE = f"""
    SELECT example_id, count(place) AS times_picked, count(*) FILTER (place = 1) AS times_first,
           avg(score) AS mean_score
    FROM prompt_examples LEFT JOIN ({TOP_K_SIMILAR}) USING (example_id) GROUP BY example_id"""

_PARSED_OUTPUTS = f"""
    SELECT *, if(error_text IS NULL AND {is_json_object_sql("output_text")}, output_text, NULL) AS parsed
    FROM model_outputs"""

EXTRACT_RESPONSES = f"""
    SELECT call_id, request_id,
           if(parsed IS NULL, 'chat', {_json_string_field_sql("action")}) AS action,
           if(parsed IS NULL, '', {_json_string_field_sql("sql")}) AS sql_text,
           coalesce(if(parsed IS NULL, coalesce('Error calling LLM: ' || error_text, output_text),
                       {_json_string_field_sql("reply")}), '') AS reply,
           coalesce(action = 'query' AND sql_text != '', false) AS runs_sql
    FROM ({_PARSED_OUTPUTS})"""

ANSWER_OUTCOMES_DAILY = f"""
    WITH last_calls AS (
        SELECT * FROM ({_PARSED_OUTPUTS}) JOIN ({EXTRACT_RESPONSES}) USING (call_id, request_id)
        QUALIFY call_id = max(call_id) OVER (PARTITION BY request_id))
    SELECT received_at::DATE AS request_date,
           CASE WHEN route != 'query' THEN route WHEN call_id IS NULL THEN 'unanswered'
                WHEN error_text IS NOT NULL THEN 'model_error' WHEN parsed IS NULL THEN 'unparsed'
                WHEN runs_sql THEN 'sql' ELSE 'chat' END AS outcome,
           count(*) AS requests, avg(date_diff('microsecond', received_at, returned_at) / 1e6) AS mean_seconds
    FROM (SELECT DISTINCT request_id, received_at FROM chat_requests) JOIN ({CLASSIFY_REQUESTS}) USING (request_id)
         LEFT JOIN last_calls USING (request_id)
    GROUP BY ALL"""

REUSE_MODEL_OUTPUTS = f"""
    WITH asked AS ({QUESTIONS}),
         reusable AS (SELECT user_message, returned_at, call_id, request_id AS source_request_id, output_text
                      FROM ({_PARSED_OUTPUTS}) JOIN asked USING (request_id)
                      WHERE {_json_string_field_sql("action")} IN ('query', 'chat'))
    SELECT request_id, call_id IS NULL AS needs_model, call_id, source_request_id, output_text
    FROM asked LEFT JOIN reusable
         ON asked.user_message = reusable.user_message AND returned_at < received_at AND source_request_id != request_id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY returned_at DESC, call_id DESC) = 1"""
