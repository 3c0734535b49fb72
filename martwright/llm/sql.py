"""Brute-force DuckDB SQL reference implementations of some corpus jobs. Tests compare the jobs against them."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
ngrams AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS ngram
  FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams),
links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id"""

_FOLDED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_FOLDED_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents),
item_windows AS (
  SELECT item_id, least(len(words), 10) AS width,
         unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS spelling
  FROM items WHERE len(words) > 0),
text_windows AS (
  SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
         unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS spelling
  FROM texts, (SELECT DISTINCT width FROM item_windows)),
hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
  FROM text_windows JOIN item_windows USING (spelling))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
filled AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM lines WHERE trimmed <> ''),
triples AS (
  SELECT doc_id, number AS first, max(number) OVER ahead AS last, list(trimmed) OVER ahead AS spelling FROM filled
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
  FROM triples WHERE len(spelling) = 3 QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY doc_id, first) > 1),
removed AS (
  SELECT doc_id, unnest(generate_series(first, last)) AS number, true AS gone FROM later
  UNION
  SELECT doc_id, number, true FROM filled QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, number) > 1),
marked AS (
  SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS gone_before
  FROM lines LEFT JOIN removed USING (doc_id, number))
SELECT doc_id, count(number) AS n_lines, count(gone) AS n_removed, count(gone) FILTER (gone_before IS NULL) AS n_runs,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), min(left(text, 0))) AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

WITHOUT_REPEATED_WORDS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
  SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS start,
         unnest([array_to_string(words[i:i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)]) AS spelling
  FROM texts),
removed AS (
  SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place, true AS gone
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY spelling) > 1)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
SELECT doc_id, count(place) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""
