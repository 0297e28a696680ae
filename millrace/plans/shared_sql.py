"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries define each plan's expected output and favor simplicity over scalability.
Tests compare plan results against them.
"""

# Match a hex-encoded UTF-8 character, a valid prefix of one, or a single invalid byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?{_UTF8_CONTINUATION_BYTE}?"
    "|.."
)
_JSON_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|\w+\s*:|."""


def text(raw: str) -> str:
    """Build SQL that decodes bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"""coalesce(try(decode({raw})), array_to_string(list_transform(
        regexp_extract_all(hex({raw}), '{_UTF8_SEQUENCE_PATTERN}'),
        lambda c: coalesce(try(decode(unhex(c))), chr(65533))), ''))"""


def header(name: str) -> str:
    """Build SQL that extracts the last header with the given name as text."""
    return text(f"(list_filter(headers, lambda h: h.hdr_key = '{name}')[-1]).hdr_value")


def field(document: str, name: str) -> str:
    """Build SQL that extracts the last top-level JSON field with the given name as text."""
    return f"""list_reverse(json_extract_string({document}, '$.*'))[
        list_position(list_reverse(json_keys({document})), '{name}')]"""


def day(ts: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def floor_time(ts: str, unit: str) -> str:
    """Build SQL that truncates a timestamp in UTC to ``unit``, such as hour or second."""
    return f"make_timestamptz(epoch_us(date_trunc('{unit}', make_timestamp(epoch_us({ts})))))"


def millis_between(start: str, end: str) -> str:
    """Build SQL for the milliseconds between two timestamps, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


def percentile(expr: str, percent: int) -> str:
    """Build SQL for the nearest-rank percentile of a group's non-null values."""
    sorted_values = f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"
    return f"({sorted_values})[(count({expr}) * {percent} + 99) // 100]"


def decode_json_topic(table: str) -> str:
    """Build SQL that decodes a JSON topic into ``verdict``, ``document`` and task fields.

    ``repair`` is the value normalized to strict JSON. ``document`` holds it only if it is an object.
    """
    strict_json = f"""array_to_string(list_transform(regexp_extract_all(body, '{_JSON_TOKEN_PATTERN}'),
        lambda t: CASE
            WHEN length(t) > 1 AND t[1] = '''' THEN '"' || replace(t[2:-2], '"', '\\"') || '"'
            ELSE regexp_replace(t, '^(\\w+)\\s*:$', '"\\1":') END), '')"""
    field_names = ("id", "action", "state", "worker")
    fields = ", ".join(f"{field('document', name)} AS {name}" for name in field_names)
    return f"""(
        WITH bodies AS (SELECT *, {text("msg_value")} AS body FROM {table}),
        repaired AS (SELECT *, if(json_valid(body), body, {strict_json}) AS repair FROM bodies),
        objects AS (
            SELECT *, if(try(json_type(repair)) = 'OBJECT', repair, NULL) AS document FROM repaired)
        SELECT *, {fields},
            coalesce(try(json_extract({field("document", "tasks")}, '$[*]')), []) AS tasks,
            CASE WHEN document IS NOT NULL THEN 'ok'
                WHEN body IS NULL OR regexp_full_match(body, '(\\s*null\\s*)?') THEN 'null_task'
                ELSE 'malformed' END AS verdict
        FROM objects)"""


def split(relation: str) -> str:
    """Build SQL that explodes ``line`` into tokens. Dotted capital I lowercases to two code points."""
    return f"""(
        SELECT *, unnest(pieces) AS word, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS word_no
        FROM (
            SELECT * EXCLUDE (line), if(line = '', [''], list_filter(
                regexp_split_to_array(line, '\\W+'),
                lambda w, i: w <> '' OR (i = 1 AND regexp_matches(line, '\\w')))) AS pieces
            FROM (SELECT * REPLACE (lower(replace(line, 'İ', 'i ')) AS line) FROM {relation})))"""


_LINES = (
    f"(SELECT ts, partition_no, offset_no, {text('msg_value')} AS line FROM text_lines)"
)

TOKENS = f"tokens AS (SELECT * EXCLUDE (pieces) FROM {split(_LINES)})"
WORDS = f"{TOKENS}, words AS (SELECT * FROM tokens WHERE word <> '')"

COUNT_RECORDS = f"""count_records AS (
    SELECT partition_no, offset_no, ts, word, verdict,
        CAST(if(unsigned >> 63 = 1, unsigned - 18446744073709551616, unsigned) AS BIGINT) AS cnt
    FROM (
        SELECT *, {text("msg_key")} AS word,
            CASE WHEN msg_key IS NULL THEN 'no_key' WHEN msg_value IS NULL THEN 'delete'
                WHEN octet_length(msg_value) <> 8 THEN 'bad_length' ELSE 'ok' END AS verdict,
            if(verdict = 'ok', '0x' || hex(msg_value), NULL)::UBIGINT::HUGEINT AS unsigned
        FROM count_updates))"""
CHANGES = f"""{COUNT_RECORDS},
    changes AS (SELECT * FROM count_records WHERE verdict IN ('ok', 'delete'))"""
ORDER_BY_OFFSET_DESC = "ORDER BY offset_no DESC, partition_no DESC"
ORDER_BY_SEND_TIME = "ORDER BY ts, partition_no, offset_no"
COUNTS = f"""{CHANGES}, counts AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY word {ORDER_BY_OFFSET_DESC}) = 1 AND cnt IS NOT NULL)"""
GET_AND_LIST = """
    SELECT 'get' AS kind, 'world' AS word, (SELECT cnt FROM counts WHERE word = 'world') AS cnt
    UNION ALL SELECT 'all', word, cnt FROM counts"""

STATUSES = f"statuses AS (SELECT * FROM {decode_json_topic('task_statuses')} WHERE id IS NOT NULL)"
REPLIES = f"replies AS (SELECT * FROM {decode_json_topic('task_replies')} WHERE id IS NOT NULL)"
TASKS = f"""{STATUSES}, {REPLIES}, submitted AS (
    SELECT id, min(ts) AS submitted_at, count(*) AS n_submissions
    FROM statuses WHERE state = 'INITIAL' GROUP BY id)"""

REQUESTS = f"""requests AS (
    SELECT *, nullif(return_topic, 'NO') AS destination FROM (
        SELECT *, {text("msg_value")} AS value_text, {header("return_topic")} AS return_topic,
            {header("correlation_id")} AS correlation_id
        FROM rpc_requests))"""
CALLS = f"""{REQUESTS},
    calls AS (SELECT * FROM requests WHERE destination IS NOT NULL AND correlation_id IS NOT NULL),
    answers AS (
        SELECT topic AS return_topic, {header("correlation_id")} AS correlation_id,
            ts, partition_no, offset_no, {text("msg_value")} AS reply_text
        FROM rpc_replies)"""
MATCHED_CALLS = f"""{CALLS},
    firsts AS (
        SELECT return_topic, correlation_id, reply_text, ts AS replied_at FROM answers
        QUALIFY row_number() OVER (PARTITION BY return_topic, correlation_id {ORDER_BY_SEND_TIME}) = 1),
    matched AS (
        SELECT *, {millis_between("ts", "replied_at")} AS latency
        FROM calls LEFT JOIN firsts USING (return_topic, correlation_id))"""

COMMITTED_OFFSETS = """places AS (
    SELECT * FROM reader_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""
