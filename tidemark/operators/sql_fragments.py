"""DuckDB SQL fragments used by the checking queries that test the operators.

Each operator module keeps plain SQL stating what its query returns, over
views named like the service tables; these fragments are the pieces they
share (storage-key naming, tag unquoting and per-fetch digests).
"""

OBJECT_NAME = """lower(replace(CASE WHEN strpos(coalesce({asset}, {dataset}) || '.csv', '/') > 0
    THEN substr(coalesce({asset}, {dataset}) || '.csv', strpos(coalesce({asset}, {dataset}) || '.csv', '/') + 1)
    ELSE coalesce({asset}, {dataset}) || '.csv' END, ' ', '_'))"""


def object_name(dataset: str = "dataset_name", asset: str = "asset_name") -> str:
    return OBJECT_NAME.format(dataset=dataset, asset=asset)


def object_key(dataset: str = "dataset_name", asset: str = "asset_name") -> str:
    return f"({dataset} || '/dataset/' || {object_name(dataset, asset)})"


def unquote(col: str) -> str:
    return (f"(CASE WHEN length({col}) >= 2 AND starts_with({col}, '\"') AND ends_with({col}, '\"') "
            f"THEN substr({col}, 2, length({col}) - 2) ELSE {col} END)")


def multipart(content: str = "content", part_size: int = 8388608) -> str:
    hex_part = 2 * part_size
    n = f"ceil(octet_length({content}) / {part_size})::BIGINT"
    return (f"(CASE WHEN {content} IS NULL THEN NULL WHEN octet_length({content}) = 0 "
            f"THEN 'd41d8cd98f00b204e9800998ecf8427e-0' ELSE md5(unhex(array_to_string(list_transform(range({n}), "
            f"lambda i: md5(unhex(substr(hex({content}), (i * {hex_part} + 1)::BIGINT, {hex_part})))), ''))) "
            f"|| '-' || {n} END)")


def fetches_cte(source: str = "snapshots") -> str:
    """One row per fetch with failure flag, digests and storage key."""
    return f"""fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, source_id, dataset_name, asset_name, bucket, url, fetched_at, landed_at,
           attempts, http_status, error, content IS NULL AS failed, md5(content) AS md5,
           octet_length(content)::BIGINT AS size, {object_key()} AS object_key, {multipart()} AS multipart_etag
    FROM {source} ORDER BY fetch_id)"""


def change_points_cte(source: str = "snapshots") -> str:
    """Fetches plus successful fetches flagged when their bytes differ from the source's previous success."""
    return fetches_cte(source) + """,
points AS (
    SELECT *, lag(fetch_id) OVER w AS prev_fetch_id,
           (lag(fetch_id) OVER w IS NULL OR lag(md5) OVER w <> md5 OR lag(size) OVER w <> size) AS changed
    FROM fetches WHERE NOT failed
    WINDOW w AS (PARTITION BY source_id ORDER BY fetched_at, fetch_id))"""


def week(ts: str) -> str:
    """The Monday on or before a timestamp's UTC date."""
    return f"date_trunc('week', ({ts} AT TIME ZONE 'UTC')::DATE)::DATE"


FETCHES_CTE = fetches_cte()

# Fetches classified against stored_objects.
STATUS_CTE = FETCHES_CTE + f""",
stored AS (SELECT bucket, object_key, {unquote('etag')} AS tag FROM stored_objects),
status AS (
    SELECT f.*, s.tag,
           CASE WHEN f.failed THEN 'failed' WHEN s.tag IS NULL THEN 'new'
                WHEN (CASE WHEN contains(s.tag, '-') THEN s.tag <> f.multipart_etag ELSE s.tag <> f.md5 END)
                THEN 'modified' ELSE 'unchanged' END AS status
    FROM fetches f LEFT JOIN stored s USING (bucket, object_key))"""

# Each source's latest fetch, classified.
LATEST_STATUS_CTE = STATUS_CTE + """,
latest AS (
    SELECT *, status IN ('new', 'modified') AS has_changes FROM status
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
summary AS (
    SELECT dataset_name, count(*)::BIGINT AS n_assets, count(*) FILTER (WHERE has_changes)::BIGINT AS n_changed,
           count(*) FILTER (WHERE status = 'failed')::BIGINT AS n_failed
    FROM latest GROUP BY dataset_name)"""

CHANGE_POINTS_CTE = change_points_cte()
