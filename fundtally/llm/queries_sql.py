"""Equivalent DuckDB SQL queries for the corpus reports that have exact results."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_COPY_GROUPS = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
        count(*) AS component_size
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

REPEATED_PASSAGES = f"""
    WITH
    split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest(
            [array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]
        ) AS passage
        FROM split),
    firsts AS (SELECT passage, min(doc_id) AS first_id FROM placed GROUP BY passage),
    judged AS (
        SELECT doc_id, word, place, bool_or(coalesce(first_id < doc_id, false))
            OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
        FROM placed LEFT JOIN firsts USING (passage))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

ARCHIVE_ROUND_TRIP = """
    WITH
    payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    hashed AS (
        SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
            FOR i IN range(1, 160, 5)], '') AS payload_digest,
        if(page_id = first_id, 'response', 'revisit') AS record_type,
        nullif(first_id, page_id) AS refers_to
    FROM hashed"""
