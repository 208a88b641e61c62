"""Reference DuckDB SQL for some of the built-in queries. The tests compare each query against its reference."""

SOURCE_MIX_SQL = r"""
WITH sizes AS (
  SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sizes GROUP BY source),
-- The words per weight if just the sources before this one stop at their limit. The true level is the highest.
levels AS (
  SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))::DOUBLE
            / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
  FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)),
rates AS (
  SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target,
         if(source_size > 0, target / source_size, 0) AS rate
  FROM levels),
drawn AS (
  SELECT sizes.*, source_size, target,
         floor(rate)::BIGINT + (('0x' || md5('0:' || doc_id)[:13])::BIGINT / 16 ** 13 < rate % 1)::BIGINT AS copies
  FROM sizes JOIN rates ON sizes.source IS NOT DISTINCT FROM rates.source)
SELECT doc_id, size, source_size, target, copies * size AS taken, source, copies FROM drawn
"""

EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)),
items AS (SELECT item_id, words, least(len(words), 10) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
  SELECT item_id, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
  FROM items),
ahead AS (
  SELECT doc_id, start,
         list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS next
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts WHERE doc_id IS NOT NULL)),
runs AS (
  SELECT doc_id, size, start, array_to_string(next[:size], ' ') AS run
  FROM ahead, (SELECT DISTINCT size FROM items) WHERE len(next) >= size),
hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
