"""Brute-force DuckDB SQL equivalents of the exact similarity queries. Suitable for small tables only."""

from jobsieve.queries.common_sql import mean_half_up, strip_whitespace
from jobsieve.queries.gold_sql import skill_mentions


def _cosine_ctes(silver_table: str) -> str:
    return f"""
    embedded AS (
        SELECT row_id, batch_date, id, country, vector, list_dot_product(vector, vector) AS square
        FROM {silver_table} JOIN (
            SELECT id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM posting_vectors
            WHERE len(embedding) = 384 AND len([1 FOR x IN embedding IF isfinite(x)]) = 384
        ) USING (id)
    ), cosines AS (
        SELECT a.batch_date, a.row_id, a.id, a.country,
            b.row_id AS other_row_id, b.id AS other_id, b.country AS other_country,
            least(coalesce(list_dot_product(a.vector, b.vector) / nullif(sqrt(a.square * b.square), 0), 0), 1)
                AS cosine
        FROM embedded AS a JOIN embedded AS b ON a.batch_date = b.batch_date AND a.row_id <> b.row_id
    ), best AS (
        SELECT row_id, greatest(max(cosine), 0) AS max_similarity
        FROM embedded LEFT JOIN cosines USING (row_id) GROUP BY row_id
    )"""


def similarity_scores(silver_table: str) -> str:
    """Build SQL that adds the max cosine similarity, duplicate flag and score to each posting."""
    return f"""
    WITH {_cosine_ctes(silver_table)}
    SELECT *, coalesce(max_similarity >= 0.92, false) AS is_duplicate,
        CASE WHEN is_duplicate THEN round((1 - max_similarity) * 100, 2)
            WHEN max_similarity IS NOT NULL THEN 100 END::DECIMAL(5, 2) AS similarity_score
    FROM {silver_table} LEFT JOIN best USING (row_id)"""


_COSINE_CTES = _cosine_ctes("silver_postings")
_SCORES = similarity_scores("silver_postings")

EMBEDDING_TEXTS = f"""
SELECT row_id, {strip_whitespace(f"{strip_whitespace('title')} || '. ' || left({strip_whitespace('description')}, 200)")} AS text
FROM silver_postings"""

TRIAL_SAMPLE = """
SELECT row_id, batch_date, id, country,
    (row_number() OVER (PARTITION BY batch_date ORDER BY row_id))::INTEGER AS position,
    count(*) OVER (PARTITION BY batch_date) AS batch_rows
FROM silver_postings QUALIFY position <= 500"""

SIMILARITY_SCORES = f"""
SELECT row_id, batch_date, id, max_similarity, is_duplicate, similarity_score::DOUBLE AS similarity_score
FROM ({_SCORES})"""

DUPLICATE_FLAGS = (
    f"SELECT row_id, is_duplicate, similarity_score FROM ({SIMILARITY_SCORES})"
)

RESULTS_WITH_SIMILARITY = f"""
SELECT result_id, record_id, stored.batch_date, stored.country,
    coalesce(fresh.similarity_score, stored.similarity_score)::DOUBLE AS similarity_score,
    composite_score::DOUBLE AS composite_score, fresh.similarity_score IS NOT NULL AS updated
FROM evaluation_results AS stored
LEFT JOIN (SELECT DISTINCT batch_date, id, country, similarity_score FROM ({_SCORES})) AS fresh
    ON fresh.batch_date = stored.batch_date AND id = record_id
    AND fresh.country IS NOT DISTINCT FROM stored.country"""

SIMILARITY_SUMMARY = f"""
SELECT batch_date, count(similarity_score) AS evaluated, count(*) - evaluated AS without_vector,
    count(*) FILTER (is_duplicate) AS flagged, coalesce({mean_half_up("similarity_score")}, 0) AS avg_score,
    0.92::DOUBLE AS threshold
FROM ({_SCORES}) GROUP BY batch_date"""

THRESHOLD_SWEEP = f"""
SELECT _source AS source, threshold_pct, count(*) AS evaluated,
    count(*) FILTER (max_similarity >= threshold_pct / 100) AS flagged, flagged / evaluated AS flagged_share
FROM (SELECT *, unnest([85, 88, 90, 92, 95, 98]) AS threshold_pct FROM ({_SCORES}))
WHERE max_similarity IS NOT NULL GROUP BY _source, threshold_pct"""

NEAREST_NEIGHBORS = f"""
WITH {_COSINE_CTES}, nearest AS (
    SELECT row_id, min(other_row_id) AS neighbor_row_id, arg_min(other_id, other_row_id) AS neighbor_id
    FROM cosines JOIN best USING (row_id)
    WHERE max_similarity > 0 AND cosine >= max_similarity - 1e-9 GROUP BY row_id
)
SELECT row_id, batch_date, neighbor_row_id, neighbor_id, max_similarity
FROM embedded JOIN best USING (row_id) LEFT JOIN nearest USING (row_id)"""

SIMILAR_PAIRS = f"""
WITH {_COSINE_CTES}
SELECT batch_date, row_id AS row_id_a, other_row_id AS row_id_b, cosine
FROM cosines WHERE cosine >= 0.92 AND row_id < other_row_id"""

CROSS_COUNTRY_REPOSTS = f"""
WITH {_COSINE_CTES}
SELECT country, other_country, count(*) AS pairs, count(DISTINCT row_id) AS postings, avg(cosine) AS avg_cosine
FROM cosines WHERE cosine >= 0.92 AND id <> other_id AND country <> other_country GROUP BY ALL"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {_COSINE_CTES},
links AS MATERIALIZED (SELECT row_id, other_row_id FROM cosines WHERE cosine >= 0.92),
reach(row_id, reached) AS (
    SELECT row_id, row_id FROM silver_postings
    UNION
    SELECT reach.row_id, other_row_id FROM reach JOIN links ON links.row_id = reached
)
SELECT row_id, batch_date, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    row_number() OVER (PARTITION BY cluster_id ORDER BY ingested_at DESC NULLS LAST, row_id DESC) = 1
        AS is_canonical
FROM silver_postings JOIN (SELECT row_id, min(reached) AS cluster_id FROM reach GROUP BY row_id) USING (row_id)"""

DEDUPLICATED_SKILL_DEMAND = f"""
SELECT batch_date, skill, count(*) AS mentions, count(*) FILTER (is_canonical) AS distinct_mentions,
    (mentions - distinct_mentions) / mentions AS repost_share
FROM ({skill_mentions("silver_postings")}) JOIN ({DUPLICATE_CLUSTERS}) USING (row_id, batch_date)
GROUP BY batch_date, skill"""
