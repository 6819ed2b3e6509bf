WITH visible AS (
    FROM {{load_history}} QUALIFY load_no <= ceil(count(*) OVER () / 2)
), revisions AS (
    FROM {{typed_events}} SEMI JOIN visible USING (snapshot_id)
)
SELECT *, (SELECT arg_max(snapshot_id, load_no) FROM visible) AS as_of_snapshot_id FROM {{newest_revisions}}
