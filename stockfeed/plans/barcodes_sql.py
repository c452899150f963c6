"""DuckDB reference queries for ``barcodes``."""

from stockfeed.plans import common_sql as common

BARCODE_PER_SKU = f"""
    SELECT *, (SELECT count(ean_code) FROM barcodes WHERE t2t_code = sku) AS candidates
    FROM ({common.FIRST_BARCODES})
"""

BARCODE_VALIDATION = f"""
    SELECT rec_no, t2t_code, ean,
           CASE WHEN coalesce(ean, '') = '' THEN 'missing'
                WHEN NOT regexp_full_match(ean, '[0-9]{{13}}') THEN 'malformed'
                WHEN ean = '0000000000000' THEN 'placeholder'
                WHEN list_sum([ean[i]::INT * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 <> 0
                    THEN 'bad_check_digit'
           END AS problem,
           rec_no IN (SELECT rec_no FROM ({common.FIRST_BARCODES})) AS is_chosen
    FROM (SELECT *, {common.CLEAN_EAN} AS ean FROM barcodes)
    WHERE problem IS NOT NULL
"""

BARCODE_CONFLICTS = f"""
    SELECT ean, count(*) AS skus, count(DISTINCT left(sku, 6)) AS style_count,
           min(sku) AS first_sku, max(sku) AS last_sku
    FROM ({common.FIRST_BARCODES})
    WHERE ean <> ''
    GROUP BY ean
    HAVING skus > 1
"""
