"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def build_chat_digests_sql(conversations: str) -> str:
    """Build the query for the expected chat digests of a table or subquery of turns."""
    return f"""
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM {conversations}),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)
                AS said,
            string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, role, text)
                AS learned
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
        sha256(learned) AS loss_sha256
    FROM joined"""


CHAT_DIGESTS = build_chat_digests_sql("conversations")


def _build_pair_scores_sql(embeddings: str, scale: int) -> str:
    """Build the query that scores every 100th embedding against all others by inner product."""
    return f"""
    WITH usable AS (
        SELECT vec_id, label, [floor({scale} * x::DOUBLE) FOR x IN embedding] AS vector
        FROM {embeddings} WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query.vec_id AS query_id, other.vec_id, query.label = other.label AS is_same_label,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0"""


NEAREST_NEIGHBOURS = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM ({_build_pair_scores_sql("embeddings", 1024)}) QUALIFY rank <= 10"""


def build_training_triples_sql(embeddings: str) -> str:
    """Build the query that mines hard negatives from a table or subquery of labelled embeddings."""
    return f"""
    WITH scored AS ({_build_pair_scores_sql(embeddings, 256)}),
    positives AS (
        SELECT query_id, vec_id AS positive_id, score AS positive_score
        FROM scored WHERE is_same_label
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) <= 5)
    SELECT query_id AS anchor_id, positive_id,
           row_number() OVER (PARTITION BY query_id, positive_id ORDER BY score DESC, vec_id)::INT
               AS rank,
           vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (query_id)
    WHERE NOT is_same_label AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
    QUALIFY rank <= 5"""


TRAINING_TRIPLES = build_training_triples_sql("embeddings")

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           if(len(words) < 100, 'A', '')
           || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
    FROM texts),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS _(letter)
    WHERE NOT contains(filter_order, letter)),
fates AS (
    SELECT *, filter_order[step] AS own,
           list_min([nullif(instr(filter_order, fails[n]), 0) FOR n IN range(1, len(fails) + 1)])
               AS removed_at
    FROM judged, orders, range(1, 6) AS _(step) WHERE len(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INT AS step, own,
           count(*) FILTER (removed_at IS NULL OR removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(fails, own)) AS redundant,
           count(*) FILTER (fails = own) AS unique_fails,
           count(*) FILTER (removed_at = step AND is_good) AS good_lost,
           count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, own)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley
FROM counted"""
