"""DuckDB SQL stating what the jobs return, over the raw tables as views.

Each constant is a complete statement: the shared ``WAREHOUSE_CTES`` rebuild
the warehouse tables from the raw views (same rules as the loads), and the
final SELECT computes the job's result.  Tests run these against the same
Parquet files and compare them with the Spark jobs.
"""

# Warehouse tables derived from the raw views.  dim_books keeps, for a
# repeated book_id, the first raw row ordered by every other column ascending
# with nulls last (the loader's fixed choice); metadata is flattened to m_*.
WAREHOUSE_CTES = r"""
WITH books_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY
      goodreads_book_id ASC NULLS LAST, best_book_id ASC NULLS LAST, work_id ASC NULLS LAST,
      books_count ASC NULLS LAST, isbn ASC NULLS LAST, isbn13 ASC NULLS LAST, authors ASC NULLS LAST,
      original_publication_year ASC NULLS LAST, original_title ASC NULLS LAST, title ASC NULLS LAST,
      language_code ASC NULLS LAST, average_rating ASC NULLS LAST, ratings_count ASC NULLS LAST,
      work_ratings_count ASC NULLS LAST, work_text_reviews_count ASC NULLS LAST,
      ratings_1 ASC NULLS LAST, ratings_2 ASC NULLS LAST, ratings_3 ASC NULLS LAST,
      ratings_4 ASC NULLS LAST, ratings_5 ASC NULLS LAST, image_url ASC NULLS LAST,
      small_image_url ASC NULLS LAST, publisher ASC NULLS LAST) AS rn
    FROM books_raw WHERE book_id IS NOT NULL) WHERE rn = 1
),
dim_books AS (
  SELECT book_id,
    nullif(title, '') AS title,
    nullif(authors, '') AS authors,
    nullif(language_code, '') AS language_code,
    CASE WHEN original_publication_year >= 0
          AND original_publication_year = floor(original_publication_year)
         THEN CAST(original_publication_year AS INTEGER) END AS publication_year,
    CAST(round(average_rating, 2) AS DECIMAL(3,2)) AS avg_rating,
    ratings_count,
    nullif(isbn, '') AS m_isbn,
    nullif(isbn13, '') AS m_isbn13,
    nullif(publisher, '') AS m_publisher,
    CAST(goodreads_book_id AS VARCHAR) AS m_goodreads_book_id,
    CAST(best_book_id AS VARCHAR) AS m_best_book_id,
    CAST(work_id AS VARCHAR) AS m_work_id
  FROM books_pick
),
dim_tags AS (
  SELECT tag_id, min(tag_name) AS tag_name FROM tag_names WHERE tag_id IS NOT NULL GROUP BY tag_id
),
dim_users AS (
  SELECT DISTINCT user_id FROM (
    SELECT user_id FROM ratings_raw UNION ALL SELECT user_id FROM to_read_raw) WHERE user_id IS NOT NULL
),
bridge AS (
  SELECT b.book_id, t.tag_id, CAST(sum(t.tag_count) AS INTEGER) AS tag_count
  FROM book_tags_raw t JOIN dim_books b ON CAST(b.m_goodreads_book_id AS BIGINT) = t.goodreads_book_id
  WHERE t.tag_id IS NOT NULL
  GROUP BY b.book_id, t.tag_id
),
fact_ratings AS (
  SELECT user_id, book_id, rating FROM ratings_raw
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
fact_to_read AS (
  SELECT DISTINCT user_id, book_id FROM to_read_raw WHERE user_id IS NOT NULL AND book_id IS NOT NULL
),
delta_source AS (
  SELECT d.* FROM ratings_delta d
  WHERE d.rating BETWEEN 1 AND 5 AND d.book_id IN (SELECT book_id FROM dim_books)
),
final_ratings AS (
  SELECT user_id, book_id, rating FROM fact_ratings f
  WHERE NOT EXISTS (SELECT 1 FROM delta_source s WHERE s.user_id = f.user_id AND s.book_id = f.book_id)
  UNION ALL
  SELECT user_id, book_id, arg_max(rating, batch_no) FROM delta_source GROUP BY user_id, book_id
),
quality AS (
  SELECT book_id, ratings_count, avg_rating,
    CAST(0.6 * ntile(100) OVER (ORDER BY ratings_count ASC NULLS LAST, book_id)
       + 0.4 * ntile(100) OVER (ORDER BY avg_rating ASC NULLS LAST, book_id) AS DECIMAL(4,1)) AS quality_score
  FROM dim_books
),
events AS (SELECT * FROM shelf_events),
first_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_time) AS rn FROM shelf_events)
  WHERE rn = 1
),
book_words AS (
  SELECT book_id, list_distinct(regexp_extract_all(lower(concat_ws(' ', coalesce(title, ''), coalesce(authors, ''))),
                                                     '[\p{L}\p{Nd}]+')) AS words
  FROM dim_books
),
title_grams AS (
  SELECT book_id, title, list_distinct(flatten(list_transform(
           list_transform(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{Nd}]+'), lambda w: '  ' || w || ' '),
           lambda p: list_transform(range(1, length(p) - 1), lambda i: substring(p, i, 3))))) AS grams
  FROM dim_books
)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


TOP_BOOKS_BY_TAG_SQL = _q("""
SELECT tag_name, book_id, tag_count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT t.tag_name, b.book_id, b.tag_count,
         dense_rank() OVER (PARTITION BY t.tag_name ORDER BY b.tag_count DESC NULLS FIRST) AS rk
  FROM bridge b JOIN dim_tags t USING (tag_id)) WHERE rk <= 5
""")

TAG_ASSIGNMENTS_SQL = _q("""
SELECT t.tag_name, b.book_id, b.tag_count FROM bridge b JOIN dim_tags t USING (tag_id)
WHERE t.tag_name IN ('fantasy', 'science-fiction', 'classic', 'philosophy')
""")

TAG_PIVOT_SQL = _q("""
SELECT d.book_id, d.title,
  CAST(CASE WHEN p.book_id IS NULL THEN 0 ELSE p.f END AS BIGINT) AS tag_fantasy,
  CAST(CASE WHEN p.book_id IS NULL THEN 0 ELSE p.s END AS BIGINT) AS tag_scifi,
  CAST(CASE WHEN p.book_id IS NULL THEN 0 ELSE p.c END AS BIGINT) AS tag_classic,
  CAST(CASE WHEN p.book_id IS NULL THEN 0 ELSE p.ph END AS BIGINT) AS tag_philosophy
FROM dim_books d LEFT JOIN (
  SELECT b.book_id,
    sum(CASE WHEN t.tag_name = 'fantasy' THEN b.tag_count ELSE 0 END) AS f,
    sum(CASE WHEN t.tag_name = 'science-fiction' THEN b.tag_count ELSE 0 END) AS s,
    sum(CASE WHEN t.tag_name = 'classic' THEN b.tag_count ELSE 0 END) AS c,
    sum(CASE WHEN t.tag_name = 'philosophy' THEN b.tag_count ELSE 0 END) AS ph
  FROM bridge b JOIN dim_tags t USING (tag_id)
  WHERE t.tag_name IN ('fantasy', 'science-fiction', 'classic', 'philosophy')
  GROUP BY b.book_id) p USING (book_id)
""")

LANGUAGE_YEAR_ROLLUP_SQL = _q("""
SELECT coalesce(language_code, 'ALL') AS lang, publication_year, CAST(n AS BIGINT) AS n_books, level FROM (
  SELECT language_code, publication_year, count(*) AS n, 0 AS level FROM dim_books GROUP BY 1, 2
  UNION ALL
  SELECT language_code, NULL, count(*), 1 FROM dim_books GROUP BY 1
  UNION ALL
  SELECT NULL, NULL, count(*), 2 FROM dim_books)
""")

RATING_PERCENTILES_SQL = _q("""
SELECT quantile_cont(CAST(avg_rating AS DOUBLE), 0.5) AS median_avg_rating,
       quantile_cont(CAST(avg_rating AS DOUBLE), 0.9) AS p90_avg_rating,
       quantile_cont(CAST(ratings_count AS DOUBLE), 0.5) AS median_ratings_count,
       quantile_cont(CAST(ratings_count AS DOUBLE), 0.9) AS p90_ratings_count
FROM dim_books
""")

SEED_AUDIENCE_SQL = _q("SELECT DISTINCT user_id FROM fact_ratings WHERE book_id = 1")

SHARED_READERS_SQL = _q("""
SELECT book_id, count(DISTINCT user_id) AS shared_users FROM fact_ratings
WHERE book_id <> 1 AND user_id IN (SELECT user_id FROM fact_ratings WHERE book_id = 1)
GROUP BY book_id
""")

ALSO_READ_SQL = _q("""
SELECT s.book_id, d.title, s.shared_users, CAST(s.rk AS INTEGER) AS rank FROM (
  SELECT book_id, shared_users, dense_rank() OVER (ORDER BY shared_users DESC) AS rk FROM (
    SELECT book_id, count(DISTINCT user_id) AS shared_users FROM fact_ratings
    WHERE book_id <> 1 AND user_id IN (SELECT user_id FROM fact_ratings WHERE book_id = 1)
    GROUP BY book_id)) s LEFT JOIN dim_books d USING (book_id)
WHERE s.rk <= 20
""")

ALSO_READ_MULTI_HOP_SQL = _q("""
, hops AS (
  SELECT b.book_id, min(h) AS hops FROM (
    SELECT r2.book_id, 1 AS h FROM fact_ratings r1 JOIN fact_ratings r2 USING (user_id) WHERE r1.book_id = 1
    UNION ALL
    SELECT r4.book_id, 2 FROM fact_ratings r1 JOIN fact_ratings r2 USING (user_id)
      JOIN fact_ratings r3 ON r3.book_id = r2.book_id JOIN fact_ratings r4 ON r4.user_id = r3.user_id
      WHERE r1.book_id = 1 AND false
  ) b GROUP BY b.book_id
),
reach1 AS (SELECT DISTINCT r2.book_id FROM fact_ratings r1 JOIN fact_ratings r2 USING (user_id) WHERE r1.book_id = 1),
users2 AS (SELECT DISTINCT user_id FROM fact_ratings WHERE book_id IN (SELECT book_id FROM reach1)),
reach2 AS (SELECT DISTINCT book_id FROM fact_ratings WHERE user_id IN (SELECT user_id FROM users2)),
users3 AS (SELECT DISTINCT user_id FROM fact_ratings WHERE book_id IN (SELECT book_id FROM reach2)),
reach3 AS (SELECT DISTINCT book_id FROM fact_ratings WHERE user_id IN (SELECT user_id FROM users3))
SELECT book_id, CAST(min(h) AS INTEGER) AS hops FROM (
  SELECT book_id, 1 AS h FROM reach1 UNION ALL SELECT book_id, 2 FROM reach2 UNION ALL SELECT book_id, 3 FROM reach3)
WHERE book_id <> 1 GROUP BY book_id
""")

CO_READERSHIP_TOP10_SQL = _q("""
SELECT book_id, CAST(rk AS INTEGER) AS rank, other_book_id, shared_users FROM (
  SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_users,
         row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id) AS rk
  FROM fact_ratings a JOIN fact_ratings b ON a.user_id = b.user_id AND a.book_id <> b.book_id
  GROUP BY a.book_id, b.book_id) WHERE rk <= 10
""")

TAG_COOCCURRENCE_SQL = _q("""
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(DISTINCT a.book_id) AS n_books
FROM bridge a JOIN bridge b ON a.book_id = b.book_id AND a.tag_id < b.tag_id
GROUP BY 1, 2
""")

USER_RATING_SUMMARY_SQL = _q("""
SELECT u.user_id, coalesce(r.n, 0) AS n_ratings, r.m AS mean_rating, coalesce(t.n, 0) AS n_to_read
FROM dim_users u
LEFT JOIN (SELECT user_id, count(*) AS n, avg(rating) AS m FROM fact_ratings GROUP BY 1) r USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM fact_to_read GROUP BY 1) t USING (user_id)
""")

BOOK_RATING_SUMMARY_SQL = _q("""
SELECT book_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
  count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
  count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
  count(*) FILTER (WHERE rating = 5) AS stars_5
FROM final_ratings GROUP BY book_id
""")

CATALOG_RATING_DRIFT_SQL = _q("""
SELECT d.book_id, CAST(d.avg_rating AS DOUBLE) AS catalog_avg, d.ratings_count AS catalog_count,
  r.m AS fact_avg, coalesce(r.n, 0) AS fact_count, r.m - CAST(d.avg_rating AS DOUBLE) AS avg_diff
FROM dim_books d LEFT JOIN (SELECT book_id, count(*) AS n, avg(rating) AS m FROM fact_ratings GROUP BY 1) r USING (book_id)
""")

AUTHOR_BOOK_STATS_SQL = _q("""
SELECT author, count(*) AS n_books, CAST(sum(ratings_count) AS BIGINT) AS total_ratings,
       avg(CAST(avg_rating AS DOUBLE)) AS mean_avg_rating
FROM (SELECT DISTINCT book_id, ratings_count, avg_rating,
             regexp_replace(a, '^\\s+|\\s+$', '', 'g') AS author
      FROM dim_books, unnest(string_split(authors, ',')) AS s(a) WHERE authors IS NOT NULL)
WHERE author <> '' GROUP BY author
""")

MOST_WANTED_BOOKS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, book_id) AS INTEGER) AS rank, book_id, d.title, n AS n_wanting
FROM (SELECT book_id, count(*) AS n FROM fact_to_read GROUP BY 1) LEFT JOIN dim_books d USING (book_id)
ORDER BY n DESC, book_id LIMIT 100
""")

TO_READ_CONVERSION_SQL = _q("""
SELECT t.book_id, count(*) AS n_to_read, count(r.user_id) AS n_rated,
       count(r.user_id) / count(*) AS conversion
FROM fact_to_read t LEFT JOIN final_ratings r USING (user_id, book_id) GROUP BY t.book_id
""")

USER_TAG_AFFINITY_SQL = _q("""
SELECT user_id, CAST(rk AS INTEGER) AS rank, tag_id, n_books FROM (
  SELECT r.user_id, b.tag_id, count(DISTINCT r.book_id) AS n_books,
         row_number() OVER (PARTITION BY r.user_id ORDER BY count(DISTINCT r.book_id) DESC, b.tag_id) AS rk
  FROM fact_ratings r JOIN bridge b USING (book_id) WHERE r.rating >= 4 GROUP BY 1, 2) WHERE rk <= 3
""")

TAG_AVERAGE_RATING_SQL = _q("""
SELECT b.tag_id, count(DISTINCT r.book_id) AS n_books, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM fact_ratings r JOIN bridge b USING (book_id) GROUP BY b.tag_id
""")

SHARED_EXTERNAL_IDS_SQL = _q("""
SELECT CAST(m_goodreads_book_id AS BIGINT) AS goodreads_book_id, count(*) AS n_books,
       list_sort(list(book_id)) AS book_ids
FROM dim_books WHERE m_goodreads_book_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
""")

EDITIONS_BY_WORK_SQL = _q("""
SELECT CAST(m_work_id AS BIGINT) AS work_id, count(*) AS n_editions, list_sort(list(book_id)) AS book_ids,
       CAST(sum(ratings_count) AS BIGINT) AS total_ratings, arg_min(title, book_id) AS first_title
FROM dim_books WHERE m_work_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
""")

BUILD_WAREHOUSE_SQL = _q("""
SELECT 'dim_books' AS table_name, count(*) AS row_count FROM dim_books
UNION ALL SELECT 'dim_tags', count(*) FROM dim_tags
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'bridge_book_tags', count(*) FROM bridge
UNION ALL SELECT 'fact_ratings', count(*) FROM fact_ratings
UNION ALL SELECT 'fact_to_read', count(*) FROM fact_to_read
UNION ALL SELECT 'quality_snapshot', count(*) FROM quality
""")

LOAD_TAGS_SQL = _q("SELECT tag_id, tag_name FROM dim_tags")
LOAD_USERS_SQL = _q("SELECT user_id FROM dim_users")
LOAD_BOOK_TAGS_SQL = _q("SELECT book_id, tag_id, tag_count FROM bridge")
LOAD_RATINGS_SQL = _q("SELECT user_id, book_id, rating FROM fact_ratings")
LOAD_TO_READ_SQL = _q("SELECT user_id, book_id FROM fact_to_read")
MERGE_RATINGS_DELTA_SQL = _q("SELECT user_id, book_id, rating FROM final_ratings")

REGISTER_DELTA_USERS_SQL = _q("""
SELECT user_id FROM dim_users UNION SELECT user_id FROM ratings_delta WHERE user_id IS NOT NULL
""")

MERGE_BOOK_TAGS_DELTA_SQL = _q("""
, tag_source AS (
  SELECT d.batch_no, b.book_id, d.tag_id, d.tag_count FROM book_tags_delta d
  JOIN dim_books b ON CAST(b.m_goodreads_book_id AS BIGINT) = d.goodreads_book_id)
SELECT book_id, tag_id, tag_count FROM bridge br
WHERE NOT EXISTS (SELECT 1 FROM tag_source s WHERE s.book_id = br.book_id AND s.tag_id = br.tag_id)
UNION ALL
SELECT book_id, tag_id, arg_max_null(tag_count, batch_no) FROM tag_source GROUP BY book_id, tag_id
""")

BOOK_BASIC_STATS_SQL = _q("""
SELECT book_id, title, avg_rating, ratings_count, m_publisher AS publisher, language_code, publication_year
FROM dim_books
""")

PUBLISHER_OR_LANGUAGE_FILTER_SQL = _q("""
SELECT book_id, title, m_publisher AS publisher FROM dim_books
WHERE coalesce(contains(lower(m_publisher), 'vintage'), false)
   OR coalesce(starts_with(lower(language_code), 'en'), false)
""")

METADATA_SEARCH_SQL = _q("""
SELECT book_id, title, m_publisher AS publisher FROM dim_books
WHERE m_publisher IS NOT NULL AND contains(lower(m_publisher), 'penguin')
ORDER BY book_id LIMIT 50
""")

METADATA_KEY_PRESENCE_SQL = _q("""
SELECT * FROM (SELECT false AS non_null, book_id, title, m_isbn13 AS isbn13 FROM dim_books ORDER BY book_id LIMIT 50)
UNION ALL
SELECT * FROM (SELECT true, book_id, title, m_isbn13 FROM dim_books WHERE m_isbn13 IS NOT NULL ORDER BY book_id LIMIT 50)
""")

TEXT_SEARCH_SQL = _q("""
SELECT d.book_id, d.title, d.authors FROM dim_books d JOIN book_words w USING (book_id)
WHERE list_contains(w.words, 'glass') AND list_contains(w.words, 'orchard')
ORDER BY d.book_id LIMIT 20
""")

TOKEN_POSTINGS_SQL = _q("SELECT unnest(words) AS token, book_id FROM book_words")

TAG_TITLE_MATCHES_SQL = _q("""
, tag_words AS (
  SELECT tag_id, list_distinct(regexp_extract_all(lower(tag_name), '[\\p{L}\\p{Nd}]+')) AS words FROM dim_tags)
SELECT t.tag_id, w.book_id FROM tag_words t JOIN book_words w ON len(t.words) > 0
WHERE list_has_all(w.words, t.words)
""")

FUZZY_TITLE_SEARCH_SQL = _q("""
, q AS (SELECT list_distinct(flatten(list_transform(
           list_transform(regexp_extract_all(lower('Glass Orchrad'), '[\\p{L}\\p{Nd}]+'), lambda w: '  ' || w || ' '),
           lambda p: list_transform(range(1, length(p) - 1), lambda i: substring(p, i, 3))))) AS g)
SELECT book_id, title, sim FROM (
  SELECT t.book_id, t.title,
    CASE WHEN len(t.grams) = 0 OR len(q.g) = 0 THEN 0.0
         ELSE len(list_intersect(t.grams, q.g)) / len(list_distinct(list_concat(t.grams, q.g))) END AS sim
  FROM title_grams t, q) WHERE sim >= 0.4
ORDER BY sim DESC, book_id LIMIT 20
""")

TRIGRAM_POSTINGS_SQL = _q("""
SELECT unnest(grams) AS trigram, book_id, CAST(len(grams) AS INTEGER) AS n_trigrams FROM title_grams
WHERE len(grams) > 0
""")

METADATA_POSTINGS_SQL = _q("""
SELECT k AS meta_key, v AS meta_value, book_id FROM dim_books,
  (VALUES ('isbn'), ('isbn13'), ('publisher'), ('goodreads_book_id'), ('best_book_id'), ('work_id')) AS keys(k),
  LATERAL (SELECT CASE k WHEN 'isbn' THEN m_isbn WHEN 'isbn13' THEN m_isbn13 WHEN 'publisher' THEN m_publisher
                         WHEN 'goodreads_book_id' THEN m_goodreads_book_id WHEN 'best_book_id' THEN m_best_book_id
                         ELSE m_work_id END AS v)
""")

EXTERNAL_ID_RESOLUTION_SQL = _q("""
SELECT t.goodreads_book_id, t.tag_id, t.tag_count, b.book_id
FROM book_tags_raw t JOIN dim_books b ON CAST(b.m_goodreads_book_id AS BIGINT) = t.goodreads_book_id
""")

POSSIBLE_DUPLICATE_BOOKS_SQL = _q("""
SELECT book_a, book_b, sim FROM (
  SELECT a.book_id AS book_a, b.book_id AS book_b,
    len(list_intersect(ga.grams, gb.grams)) / len(list_distinct(list_concat(ga.grams, gb.grams))) AS sim
  FROM dim_books a JOIN dim_books b ON a.authors = b.authors AND a.book_id < b.book_id
  JOIN title_grams ga ON ga.book_id = a.book_id JOIN title_grams gb ON gb.book_id = b.book_id
  WHERE len(ga.grams) > 0 AND len(gb.grams) > 0) WHERE sim >= 0.6
""")

REFRESH_QUALITY_SNAPSHOT_SQL = _q("SELECT book_id, ratings_count, avg_rating, quality_score FROM quality")

TOP_QUALITY_BOOKS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY quality_score DESC, book_id) AS INTEGER) AS rank,
       book_id, ratings_count, avg_rating, quality_score
FROM quality ORDER BY quality_score DESC, book_id LIMIT 50
""")

HIGH_QUALITY_RATINGS_SQL = _q("""
SELECT r.user_id, r.book_id, r.rating FROM fact_ratings r JOIN quality q USING (book_id)
WHERE q.quality_score >= 80
""")

CLUSTERED_RATING_COPIES_SQL = _q("SELECT book_id, user_id, rating FROM fact_ratings")

QUARANTINE_REJECTED_RATINGS_SQL = _q("""
SELECT user_id, book_id, rating,
  CASE WHEN user_id IS NULL THEN 'null_user' WHEN book_id IS NULL THEN 'null_book' ELSE 'bad_rating' END AS reason
FROM ratings_raw
WHERE user_id IS NULL OR book_id IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5
""")

RATINGS_DELTA_AUDIT_SQL = _q("""
, src AS (
  SELECT s.batch_no, s.user_id, s.book_id,
    (EXISTS (SELECT 1 FROM fact_ratings f WHERE f.user_id = s.user_id AND f.book_id = s.book_id)
     OR EXISTS (SELECT 1 FROM delta_source p WHERE p.user_id = s.user_id AND p.book_id = s.book_id
                AND p.batch_no < s.batch_no)) AS upd
  FROM delta_source s),
first_seen AS (
  SELECT user_id, min(batch_no) AS batch_no FROM ratings_delta WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM dim_users) GROUP BY user_id)
SELECT d.batch_no, count(*) AS rows_in,
  count(*) FILTER (WHERE d.rating IS NULL OR d.rating NOT BETWEEN 1 AND 5) AS bad_rating,
  count(*) FILTER (WHERE d.rating BETWEEN 1 AND 5
                   AND (d.book_id IS NULL OR d.book_id NOT IN (SELECT book_id FROM dim_books))) AS unknown_book,
  (SELECT count(*) FROM src WHERE src.batch_no = d.batch_no AND NOT upd) AS inserted,
  (SELECT count(*) FROM src WHERE src.batch_no = d.batch_no AND upd) AS updated,
  (SELECT count(*) FROM first_seen f WHERE f.batch_no = d.batch_no) AS new_users
FROM ratings_delta d GROUP BY d.batch_no
""")

REPEATED_KEY_REPORT_SQL = _q("""
SELECT 'books_raw' AS check_name, CAST(book_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM books_raw WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1
UNION ALL
SELECT 'tag_names', CAST(tag_id AS VARCHAR), count(*) FROM (SELECT DISTINCT tag_id, tag_name FROM tag_names)
WHERE tag_id IS NOT NULL GROUP BY tag_id HAVING count(*) > 1
UNION ALL
SELECT 'ratings_raw', user_id || '|' || book_id, count(*) FROM ratings_raw
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY user_id, book_id HAVING count(*) > 1
UNION ALL
SELECT 'ratings_delta', batch_no || '|' || user_id || '|' || book_id, count(*) FROM ratings_delta
WHERE batch_no IS NOT NULL AND user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY batch_no, user_id, book_id HAVING count(*) > 1
UNION ALL
SELECT 'book_tags_delta', batch_no || '|' || goodreads_book_id || '|' || tag_id, count(*) FROM book_tags_delta
WHERE batch_no IS NOT NULL AND goodreads_book_id IS NOT NULL AND tag_id IS NOT NULL
GROUP BY batch_no, goodreads_book_id, tag_id HAVING count(*) > 1
""")

NULL_KEY_REPORT_SQL = _q("""
SELECT 'books_raw.book_id' AS column_name, count(*) FILTER (WHERE book_id IS NULL) AS null_rows FROM books_raw
UNION ALL SELECT 'books_raw.title', count(*) FILTER (WHERE title IS NULL OR title = '') FROM books_raw
UNION ALL SELECT 'tag_names.tag_id', count(*) FILTER (WHERE tag_id IS NULL) FROM tag_names
UNION ALL SELECT 'tag_names.tag_name', count(*) FILTER (WHERE tag_name IS NULL) FROM tag_names
UNION ALL SELECT 'book_tags_raw.goodreads_book_id', count(*) FILTER (WHERE goodreads_book_id IS NULL) FROM book_tags_raw
UNION ALL SELECT 'book_tags_raw.tag_id', count(*) FILTER (WHERE tag_id IS NULL) FROM book_tags_raw
UNION ALL SELECT 'ratings_raw.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM ratings_raw
UNION ALL SELECT 'ratings_raw.book_id', count(*) FILTER (WHERE book_id IS NULL) FROM ratings_raw
UNION ALL SELECT 'ratings_raw.rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings_raw
UNION ALL SELECT 'to_read_raw.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM to_read_raw
UNION ALL SELECT 'to_read_raw.book_id', count(*) FILTER (WHERE book_id IS NULL) FROM to_read_raw
UNION ALL SELECT 'ratings_delta.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM ratings_delta
UNION ALL SELECT 'ratings_delta.book_id', count(*) FILTER (WHERE book_id IS NULL) FROM ratings_delta
UNION ALL SELECT 'book_tags_delta.tag_id', count(*) FILTER (WHERE tag_id IS NULL) FROM book_tags_delta
""")

ORPHAN_KEY_REPORT_SQL = _q("""
, bk AS (SELECT DISTINCT book_id AS k FROM books_raw WHERE book_id IS NOT NULL),
gk AS (SELECT DISTINCT goodreads_book_id AS k FROM books_raw WHERE book_id IS NOT NULL AND goodreads_book_id IS NOT NULL),
tk AS (SELECT DISTINCT tag_id AS k FROM tag_names WHERE tag_id IS NOT NULL)
SELECT 'ratings_raw.book_id' AS reference, count(*) AS orphan_rows, count(DISTINCT book_id) AS orphan_values
  FROM ratings_raw WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT k FROM bk)
UNION ALL SELECT 'to_read_raw.book_id', count(*), count(DISTINCT book_id)
  FROM to_read_raw WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT k FROM bk)
UNION ALL SELECT 'ratings_delta.book_id', count(*), count(DISTINCT book_id)
  FROM ratings_delta WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT k FROM bk)
UNION ALL SELECT 'shelf_events.book_id', count(*), count(DISTINCT book_id)
  FROM shelf_events WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT k FROM bk)
UNION ALL SELECT 'book_tags_raw.goodreads_book_id', count(*), count(DISTINCT goodreads_book_id)
  FROM book_tags_raw WHERE goodreads_book_id IS NOT NULL AND goodreads_book_id NOT IN (SELECT k FROM gk)
UNION ALL SELECT 'book_tags_delta.goodreads_book_id', count(*), count(DISTINCT goodreads_book_id)
  FROM book_tags_delta WHERE goodreads_book_id IS NOT NULL AND goodreads_book_id NOT IN (SELECT k FROM gk)
UNION ALL SELECT 'book_tags_raw.tag_id', count(*), count(DISTINCT tag_id)
  FROM book_tags_raw WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT k FROM tk)
UNION ALL SELECT 'book_tags_delta.tag_id', count(*), count(DISTINCT tag_id)
  FROM book_tags_delta WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT k FROM tk)
""")

RANGE_VIOLATION_REPORT_SQL = _q("""
SELECT 'ratings_raw.rating' AS column_name, count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS violations,
       CAST(min(rating) AS DOUBLE) AS min_value, CAST(max(rating) AS DOUBLE) AS max_value FROM ratings_raw
UNION ALL SELECT 'ratings_delta.rating', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5),
       CAST(min(rating) AS DOUBLE), CAST(max(rating) AS DOUBLE) FROM ratings_delta
UNION ALL SELECT 'books_raw.average_rating', count(*) FILTER (WHERE round(average_rating, 2) NOT BETWEEN 0 AND 5),
       CAST(min(average_rating) AS DOUBLE), CAST(max(average_rating) AS DOUBLE) FROM books_raw
""")

RATING_TIMELINE_SQL = _q("""
SELECT user_id, book_id, CAST(seq AS INTEGER) AS seq, CAST(DATE '2023-01-01' + CAST(seq - 1 AS INTEGER) AS DATE) AS activity_date
FROM (SELECT user_id, book_id, row_number() OVER (PARTITION BY user_id ORDER BY book_id) AS seq FROM fact_ratings)
""")


def _retention(events_sql: str, user: str, ts: str) -> str:
    return f"""
, ev AS ({events_sql}),
um AS (SELECT DISTINCT {user} AS user_id, CAST(date_trunc('month', CAST({ts} AS DATE)) AS DATE) AS m
       FROM ev WHERE {user} IS NOT NULL),
coh AS (SELECT user_id, min(m) AS c FROM um GROUP BY user_id)
SELECT coh.c AS cohort_month, um.m AS activity_month,
  CAST(year(coh.c) AS INTEGER) AS cohort_year, CAST(month(coh.c) AS INTEGER) AS cohort_m,
  CAST(year(um.m) AS INTEGER) AS act_year, CAST(month(um.m) AS INTEGER) AS act_m,
  CAST(12 * (year(um.m) - year(coh.c)) + month(um.m) - month(coh.c) AS INTEGER) AS cohort_age_m,
  count(*) AS active_users
FROM um JOIN coh USING (user_id) GROUP BY 1, 2
"""


RATING_SEQUENCE_COHORTS_SQL = _q(_retention(
    "SELECT user_id, DATE '2023-01-01' + CAST(row_number() OVER (PARTITION BY user_id ORDER BY book_id) - 1 AS INTEGER)"
    " AS activity_date FROM fact_ratings", "user_id", "activity_date"))

COHORT_RETENTION_SQL = _q(_retention("SELECT * FROM shelf_events", "user_id", "event_time"))

USER_COHORTS_SQL = _q("""
SELECT user_id, CAST(date_trunc('month', min(event_time)) AS DATE) AS cohort_month, min(event_time) AS first_event
FROM shelf_events WHERE user_id IS NOT NULL GROUP BY user_id
""")

ACTIVITY_GAPS_SQL = _q("""
, days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM shelf_events WHERE user_id IS NOT NULL),
lagged AS (SELECT user_id, d, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS p FROM days)
SELECT user_id, CAST(p + 1 AS DATE) AS gap_start, CAST(d - 1 AS DATE) AS gap_end, CAST(d - p - 1 AS BIGINT) AS days
FROM lagged WHERE d - p > 1
""")

ACTIVITY_CALENDAR_SQL = _q("""
, days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM shelf_events WHERE user_id IS NOT NULL),
span AS (SELECT user_id, min(d) AS lo, max(d) AS hi FROM days GROUP BY user_id),
cal AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.user_id, c.day, d.d IS NOT NULL AS has_event
FROM cal c LEFT JOIN days d ON d.user_id = c.user_id AND d.d = c.day
""")

DAILY_ACTIVE_READERS_SQL = _q("""
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS active_users
FROM shelf_events GROUP BY 1
""")

DEDUP_SHELF_EVENTS_SQL = _q("SELECT * FROM first_events")

BOOK_DAILY_ACTIVITY_SQL = _q("""
SELECT book_id, CAST(event_time AS DATE) AS day, action, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS readers
FROM shelf_events WHERE book_id IS NOT NULL GROUP BY 1, 2, 3
""")

LATE_ARRIVAL_REPORT_SQL = _q("""
SELECT CAST(received_time AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE received_time - event_time > INTERVAL 1 HOUR) AS late_1h,
  count(*) FILTER (WHERE received_time - event_time > INTERVAL 1 DAY) AS late_1d,
  count(*) FILTER (WHERE received_time - event_time > INTERVAL 7 DAY) AS late_7d,
  CAST(floor(max(epoch_us(received_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM shelf_events GROUP BY 1
""")

READING_FUNNEL_SQL = _q("""
SELECT book_id,
  count(DISTINCT user_id) FILTER (WHERE action = 'shelved') AS shelved_users,
  count(DISTINCT user_id) FILTER (WHERE action = 'started') AS started_users,
  count(DISTINCT user_id) FILTER (WHERE action = 'finished') AS finished_users,
  CASE WHEN count(DISTINCT user_id) FILTER (WHERE action = 'started') > 0
       THEN count(DISTINCT user_id) FILTER (WHERE action = 'finished')
            / count(DISTINCT user_id) FILTER (WHERE action = 'started') END AS finish_rate
FROM shelf_events
WHERE book_id IS NOT NULL AND user_id IS NOT NULL AND action IN ('shelved', 'started', 'finished')
GROUP BY book_id
""")

TABLE_PROFILE_SQL = _q("""
SELECT 'book_id' AS column_name, count(*) AS row_count, count(*) - count(book_id) AS null_count,
  count(DISTINCT book_id) AS distinct_count, CAST(min(book_id) AS VARCHAR) AS min_value, CAST(max(book_id) AS VARCHAR) AS max_value FROM dim_books
UNION ALL SELECT 'title', count(*), count(*) - count(title), count(DISTINCT title), min(title), max(title) FROM dim_books
UNION ALL SELECT 'authors', count(*), count(*) - count(authors), count(DISTINCT authors), min(authors), max(authors) FROM dim_books
UNION ALL SELECT 'language_code', count(*), count(*) - count(language_code), count(DISTINCT language_code), min(language_code), max(language_code) FROM dim_books
UNION ALL SELECT 'publication_year', count(*), count(*) - count(publication_year), count(DISTINCT publication_year),
  CAST(min(publication_year) AS VARCHAR), CAST(max(publication_year) AS VARCHAR) FROM dim_books
UNION ALL SELECT 'avg_rating', count(*), count(*) - count(avg_rating), count(DISTINCT avg_rating),
  CAST(min(avg_rating) AS VARCHAR), CAST(max(avg_rating) AS VARCHAR) FROM dim_books
UNION ALL SELECT 'ratings_count', count(*), count(*) - count(ratings_count), count(DISTINCT ratings_count),
  CAST(min(ratings_count) AS VARCHAR), CAST(max(ratings_count) AS VARCHAR) FROM dim_books
""")


CATALOG_HISTORY_SQL = _q("""
, deliveries AS (
  SELECT NULL::INTEGER AS batch_no, book_id, title, average_rating, ratings_count FROM books_raw
  UNION ALL SELECT batch_no, book_id, title, average_rating, ratings_count FROM books_delta),
held AS (
  SELECT * FROM (
    SELECT batch_no, book_id, nullif(title, '') AS title, CAST(round(average_rating, 2) AS DECIMAL(3,2)) AS avg_rating,
      ratings_count, row_number() OVER (PARTITION BY book_id, batch_no ORDER BY ratings_count DESC NULLS LAST,
        round(average_rating, 2) DESC NULLS LAST, nullif(title, '') DESC NULLS LAST) AS rn
    FROM deliveries WHERE book_id IS NOT NULL) WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
    OR avg_rating IS DISTINCT FROM lag(avg_rating) OVER w
    OR ratings_count IS DISTINCT FROM lag(ratings_count) OVER w AS starts
  FROM held WINDOW w AS (PARTITION BY book_id ORDER BY batch_no NULLS FIRST))
SELECT book_id, CAST(row_number() OVER w AS INTEGER) AS version, title, avg_rating, ratings_count,
  batch_no AS valid_from, lead(batch_no) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY book_id ORDER BY batch_no NULLS FIRST)
""")

RECONCILE_APP_RATINGS_SQL = _q("""
, app AS (
  SELECT * FROM (
    SELECT user_id, book_id, CAST(detail AS INTEGER) AS app_rating, event_time AS rated_at,
      row_number() OVER (PARTITION BY user_id, book_id ORDER BY event_time DESC, event_id DESC, detail DESC) AS rn
    FROM shelf_events WHERE action = 'rated' AND detail IN ('1', '2', '3', '4', '5')
      AND user_id IS NOT NULL AND book_id IS NOT NULL) WHERE rn = 1)
SELECT user_id, book_id, app_rating, rated_at, f.rating AS stored_rating,
  CASE WHEN f.rating IS NULL THEN 'missing' WHEN f.rating = app_rating THEN 'same' ELSE 'different' END AS status
FROM app LEFT JOIN final_ratings f USING (user_id, book_id)
""")

READING_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(read_time - lag(read_time) OVER w > INTERVAL 30 MINUTES, true) AS starts
  FROM (SELECT DISTINCT * FROM page_reads WHERE user_id IS NOT NULL)
  WINDOW w AS (PARTITION BY user_id, device_id ORDER BY read_time)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id, device_id ORDER BY read_time, starts DESC
    ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, device_id, min(read_time) AS session_start, max(read_time) AS session_end,
  count(*) AS reports, sum(pages) AS pages, count(DISTINCT book_id) AS n_books
FROM numbered GROUP BY user_id, device_id, session
"""

SEARCH_CTES = """
, search_words AS (
  SELECT *, list_sort(list_distinct(regexp_extract_all(lower(query_text), '[\\p{L}\\p{Nd}]+'))) AS words
  FROM search_queries)
"""

TAG_SEARCH_LOOKUP_SQL = _q(SEARCH_CTES + """
SELECT s.search_id, b.book_id FROM search_words s JOIN book_words b ON len(s.words) > 0
WHERE list_has_all(b.words, s.words)
""")

UNMET_SEARCHES_SQL = _q(SEARCH_CTES + """
SELECT array_to_string(words, ' ') AS query_words, count(*) AS searches, count(DISTINCT user_id) AS readers,
  max(search_time) AS last_search
FROM search_words s
WHERE len(words) > 0 AND NOT EXISTS (SELECT 1 FROM book_words b WHERE list_has_all(b.words, s.words))
GROUP BY words
""")

READER_SIMILARITY_TOPK_SQL = _q("""
, liked AS (SELECT user_id, book_id FROM fact_ratings WHERE rating >= 4),
shared AS (
  SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_books
  FROM liked a JOIN liked b ON a.book_id = b.book_id AND a.user_id <> b.user_id GROUP BY ALL)
SELECT user_id, CAST(rk AS INTEGER) AS rank, other_user_id, shared_books FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_books DESC, other_user_id) AS rk FROM shared)
WHERE rk <= 10
""")

REFRESH_WAREHOUSE_SQL = _q("""
, new_books AS (
  SELECT book_id, arg_min(goodreads_book_id, batch_no) AS ext_id FROM books_delta
  WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM dim_books) GROUP BY book_id),
all_books AS (
  SELECT book_id, CAST(m_goodreads_book_id AS BIGINT) AS ext_id FROM dim_books UNION ALL SELECT * FROM new_books),
seeded AS (
  SELECT b.book_id, t.tag_id, sum(t.tag_count) AS tag_count FROM book_tags_raw t
  JOIN all_books b ON b.ext_id = t.goodreads_book_id WHERE t.tag_id IS NOT NULL GROUP BY ALL),
tag_changes AS (
  SELECT b.book_id, d.tag_id, max(d.batch_no) AS batch_no FROM book_tags_delta d
  JOIN all_books b ON b.ext_id = d.goodreads_book_id GROUP BY ALL),
tag_values AS (
  SELECT c.book_id, c.tag_id, d.tag_count FROM tag_changes c JOIN all_books b USING (book_id)
  JOIN book_tags_delta d ON d.batch_no = c.batch_no AND d.tag_id = c.tag_id AND d.goodreads_book_id = b.ext_id),
tags_end AS (
  SELECT * FROM tag_values UNION ALL
  SELECT * FROM seeded s WHERE NOT EXISTS (SELECT 1 FROM tag_values v WHERE v.book_id = s.book_id AND v.tag_id = s.tag_id)),
rating_values AS (
  SELECT user_id, book_id, arg_max(rating, batch_no) AS rating FROM ratings_delta
  WHERE rating BETWEEN 1 AND 5 AND book_id IN (SELECT book_id FROM all_books) GROUP BY user_id, book_id)
SELECT 'dim_books' AS table_name, (SELECT count(*) FROM dim_books) AS rows_before,
  (SELECT count(*) FROM new_books) AS added, 0 AS changed
UNION ALL SELECT 'dim_tags', (SELECT count(*) FROM dim_tags), 0, 0
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users), (SELECT count(DISTINCT user_id) FROM ratings_delta
  WHERE user_id NOT IN (SELECT user_id FROM dim_users)), 0
UNION ALL SELECT 'bridge_book_tags', (SELECT count(*) FROM bridge), count(*) FILTER (b.book_id IS NULL),
  count(*) FILTER (b.book_id IS NOT NULL AND b.tag_count IS DISTINCT FROM e.tag_count)
  FROM tags_end e LEFT JOIN bridge b ON b.book_id = e.book_id AND b.tag_id = e.tag_id
UNION ALL SELECT 'fact_ratings', (SELECT count(*) FROM fact_ratings), count(*) FILTER (f.book_id IS NULL),
  count(*) FILTER (f.rating <> r.rating)
  FROM rating_values r LEFT JOIN fact_ratings f ON f.book_id = r.book_id AND f.user_id = r.user_id
UNION ALL SELECT 'fact_to_read', (SELECT count(*) FROM fact_to_read), 0, 0
""")


RATING_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, book_id, event_time, CAST(detail AS INTEGER) AS rating FROM shelf_events
  WHERE action = 'rated' AND user_id IS NOT NULL AND book_id IS NOT NULL AND detail IN ('1', '2', '3', '4', '5'))
SELECT user_id, book_id, event_time, rating, count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean,
  count(*) OVER b AS book_ratings, avg(rating) OVER b AS book_mean
FROM r WINDOW
  u AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  b AS (PARTITION BY book_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

FOLD_EDITIONS_SQL = _q("""
, editions AS (
  SELECT book_id, coalesce(CASE WHEN m_work_id IS NOT NULL THEN min(book_id) OVER (PARTITION BY m_work_id) END, book_id) AS kept
  FROM dim_books),
r AS (SELECT kept, user_id, max(rating) AS rating FROM fact_ratings JOIN editions USING (book_id) GROUP BY ALL),
w AS (SELECT DISTINCT kept, user_id FROM fact_to_read JOIN editions USING (book_id)),
t AS (SELECT kept, tag_id, sum(tag_count) AS tag_count FROM bridge JOIN editions USING (book_id) GROUP BY ALL)
SELECT kept AS book_id, count(*) AS n_editions,
  (SELECT count(*) FROM r WHERE r.kept = e.kept) AS n_ratings, (SELECT avg(rating) FROM r WHERE r.kept = e.kept) AS mean_rating,
  (SELECT count(*) FROM w WHERE w.kept = e.kept) AS n_to_read, (SELECT count(*) FROM t WHERE t.kept = e.kept) AS n_tags,
  (SELECT sum(tag_count) FROM t WHERE t.kept = e.kept) AS tag_total
FROM editions e GROUP BY kept
""")


def all_sql() -> dict[str, str]:
    """Query name -> SQL, for every job that has a DuckDB statement of its result."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and name != "WAREHOUSE_CTES":
            out[name[:-4].lower()] = value
    return out
