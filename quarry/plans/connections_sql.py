"""DuckDB SQL stating the results of the connection-log jobs, used as test oracles.

Valid lines match the record shape; the label is field 42 and the features are fields 1
and 5..41 (1-based) as doubles.
"""

# A valid record line: a number, three text fields, 37 numbers, a non-empty label, then any
# trailing commas. NUM is a decimal number with optional sign, fraction, exponent, spaces.
_NUM = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
VALID_LINE_RE = "^" + _NUM + ",[^,]*,[^,]*,[^,]*,(" + _NUM + ",){37}[^,]+,*$"

PARSED_SQL = f"""
WITH v AS (SELECT value, string_split(value, ',') AS f FROM connection_log
           WHERE regexp_full_match(value, '{VALID_LINE_RE}'))
SELECT f[42] AS label,
       list_transform([f[1]] || f[5:41], lambda x: CAST(trim(x) AS DOUBLE)) AS features
FROM v
"""

LABEL_HISTOGRAM_SQL = """
WITH t AS (SELECT value, rtrim(value, ',') AS r FROM connection_log),
     l AS (SELECT CASE WHEN value = '' THEN '' ELSE split_part(r, ',', -1) END AS label
           FROM t WHERE value = '' OR r <> ''),
     c AS (SELECT label, count(*) AS "count" FROM l GROUP BY label)
SELECT row_number() OVER (ORDER BY "count" DESC, label) AS position, label, "count" FROM c
"""

FEATURE_STATS_SQL = f"""
WITH p AS ({PARSED_SQL}),
     e AS (SELECT unnest(generate_series(0, 37)) AS pos, features FROM p),
     x AS (SELECT pos, features[pos + 1] AS x FROM e),
     s AS (SELECT pos, count(*) AS n, sum(x) AS total, sum(x * x) AS total_sq FROM x GROUP BY pos)
SELECT CAST(pos AS INTEGER) AS pos, n, total, total_sq, total / n AS mean,
       CASE WHEN n * total_sq - total * total > 0
            THEN sqrt(n * total_sq - total * total) / n ELSE 0 END AS stddev
FROM s
"""

ASSIGNED_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({PARSED_SQL})),
     d AS (SELECT p.rid, p.label, c.center_id,
                  list_distance(p.features, c.center) AS dist
           FROM p, supplied_centers c),
     b AS (SELECT rid, label, arg_min(center_id, struct_pack(dist := dist, id := center_id))
                  AS cluster, min(dist) AS distance FROM d GROUP BY rid, label)
SELECT label, cluster, distance FROM b
"""

CLUSTER_LABEL_COUNTS_SQL = f"""
SELECT cluster, label, count(*) AS "count" FROM ({ASSIGNED_SQL}) GROUP BY cluster, label
"""

CLUSTER_ENTROPY_SQL = f"""
WITH c AS ({CLUSTER_LABEL_COUNTS_SQL}),
     s AS (SELECT cluster, label, "count", sum("count") OVER (PARTITION BY cluster) AS size FROM c)
SELECT cluster, CAST(max(size) AS BIGINT) AS size,
       greatest(-sum(("count" / size) * ln("count" / size)), 0) AS entropy
FROM s GROUP BY cluster
"""

MEAN_DISTANCE_SQL = f"""
SELECT (SELECT count(*) FROM supplied_centers) AS k, count(*) AS n, avg(distance) AS mean_distance
FROM ({ASSIGNED_SQL})
"""

ENTROPY_SCORE_SQL = f"""
SELECT (SELECT count(*) FROM supplied_centers) AS k, CAST(sum(size) AS BIGINT) AS n,
       sum(size * entropy) / sum(size) AS score
FROM ({CLUSTER_ENTROPY_SQL})
"""

CLUSTER_LABEL_REPORT_SQL = f"""
WITH c AS ({CLUSTER_LABEL_COUNTS_SQL}),
     t AS (SELECT cluster, label, CAST(cluster AS VARCHAR) AS cs, CAST("count" AS VARCHAR) AS ns
           FROM c)
SELECT row_number() OVER (ORDER BY cluster, label) AS position,
       lpad(cs, CAST(greatest(1, length(cs)) AS INTEGER), ' ')
       || lpad(label, CAST(greatest(18, length(label)) AS INTEGER), ' ')
       || lpad(ns, CAST(greatest(8, length(ns)) AS INTEGER), ' ') AS line
FROM t
"""

NEAREST_CENTER_EXPORT_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({PARSED_SQL})),
     d AS (SELECT p.rid, p.features, c.center_id,
                  list_distance(p.features, c.center) AS dist
           FROM p, supplied_centers c)
SELECT arg_min(center_id, struct_pack(dist := dist, id := center_id)) AS cluster,
       any_value(features) AS features
FROM d GROUP BY rid
"""

SUPPLIED_CENTER_SIZES_SQL = f"""
WITH a AS ({ASSIGNED_SQL})
SELECT c.center_id, count(a.cluster) AS size
FROM supplied_centers c LEFT JOIN a ON a.cluster = c.center_id
GROUP BY c.center_id
"""

LABEL_DISTANCE_SUMMARY_SQL = f"""
SELECT label, count(*) AS n, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM ({ASSIGNED_SQL}) GROUP BY label
"""

FARTHEST_CONNECTIONS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({PARSED_SQL})),
     d AS (SELECT p.rid, p.label, p.features, c.center_id,
                  list_distance(p.features, c.center) AS dist
           FROM p, supplied_centers c),
     b AS (SELECT rid, any_value(label) AS label, any_value(features) AS features,
                  arg_min(center_id, struct_pack(dist := dist, id := center_id)) AS cluster,
                  min(dist) AS distance
           FROM d GROUP BY rid),
     t AS (SELECT min(distance) AS bound
           FROM (SELECT distance FROM b ORDER BY distance DESC LIMIT 100))
SELECT label, cluster, distance, features FROM b WHERE distance >= (SELECT bound FROM t)
"""

LABEL_CENTROIDS_SQL = f"""
WITH p AS ({PARSED_SQL}),
     e AS (SELECT label, unnest(generate_series(1, 38)) AS pos, features FROM p),
     m AS (SELECT label, pos, count(*) AS n, avg(features[pos]) AS m FROM e GROUP BY label, pos)
SELECT label, max(n) AS n, list(m ORDER BY pos) AS center FROM m GROUP BY label
"""

CONNECTION_ORACLES = {
    "connection_parse": PARSED_SQL,
    "label_histogram": LABEL_HISTOGRAM_SQL,
    "feature_stats": FEATURE_STATS_SQL,
    "assign_supplied_centers": ASSIGNED_SQL,
    "cluster_label_counts": CLUSTER_LABEL_COUNTS_SQL,
    "cluster_entropy": CLUSTER_ENTROPY_SQL,
    "mean_distance_supplied": MEAN_DISTANCE_SQL,
    "entropy_score_supplied": ENTROPY_SCORE_SQL,
    "cluster_label_report": CLUSTER_LABEL_REPORT_SQL,
    "nearest_center_export": NEAREST_CENTER_EXPORT_SQL,
    "supplied_center_sizes": SUPPLIED_CENTER_SIZES_SQL,
    "label_distance_summary": LABEL_DISTANCE_SUMMARY_SQL,
    "farthest_connections": FARTHEST_CONNECTIONS_SQL,
    "label_centroids": LABEL_CENTROIDS_SQL,
}
