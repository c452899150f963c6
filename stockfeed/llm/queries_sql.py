"""DuckDB equivalents of the functions in ``queries`` that can be expressed in SQL."""

EXACT_COPIES = r"""
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY length(whole) DESC, doc_id)
               AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents
    )
"""
