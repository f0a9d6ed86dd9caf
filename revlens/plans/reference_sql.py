"""Reference SQL (DuckDB dialect) stating what the reports return, for testing them.

Each constant is one query over the raw tables ``product_info``, ``reviews`` and
``brands`` registered as views. They share the CTE chain in :data:`PREPARED`,
which types the catalogue and cleans the reviews with the same rules as
``revlens.operators.cleaning``, written independently in SQL. Results are cast
to the Spark types the reports return.
"""

from __future__ import annotations

from pyspark.sql import types as T

from revlens.operators.profiling import EXPECTED_TYPES
from revlens.sources.tables import PRODUCT_SCHEMA, REVIEW_SCHEMA

# Typed catalogue and clean reviews, as CTEs named `catalogue` and `clean`.
PREPARED = r"""
WITH catalogue AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(rating, e' \t\n\r\x0b\x0c'),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(rating, e' \t\n\r\x0b\x0c') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(reviews, e' \t\n\r\x0b\x0c'), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(reviews, e' \t\n\r\x0b\x0c') AS INTEGER) END AS reviews)
  FROM product_info
),
nonempty AS (
  SELECT * FROM reviews
  WHERE NOT (review_id IS NULL AND author_id IS NULL AND rating IS NULL AND is_recommended IS NULL
    AND helpfulness IS NULL AND total_feedback_count IS NULL AND total_neg_feedback_count IS NULL
    AND total_pos_feedback_count IS NULL AND submission_time IS NULL AND review_title IS NULL
    AND review_text IS NULL AND skin_tone IS NULL AND eye_color IS NULL AND skin_type IS NULL
    AND hair_color IS NULL AND product_id IS NULL AND product_name IS NULL AND brand_name IS NULL
    AND price_usd IS NULL)
),
rated AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(rating, '[0-9.]+') THEN TRY_CAST(rating AS DOUBLE) END AS rating)
  FROM nonempty
),
imputed AS (
  SELECT * REPLACE (coalesce(rating, (SELECT avg(rating) FROM rated)) AS rating) FROM rated
),
deduped AS (SELECT DISTINCT * FROM imputed),
clean AS (
  SELECT review_id, author_id, rating, is_recommended, helpfulness, total_feedback_count,
    total_neg_feedback_count, total_pos_feedback_count,
    CASE WHEN regexp_full_match(trim(submission_time, e' \t\n\r\x0b\x0c'),
                                '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?', 's')
         THEN TRY_CAST(regexp_extract(trim(submission_time, e' \t\n\r\x0b\x0c'),
                                      '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS submission_time,
    review_title,
    CASE WHEN review_text IS NULL OR regexp_full_match(review_text, '[ \t\n\r\x0b\x0c]*')
         THEN 'Not Available' ELSE review_text END AS review_text,
    review_text IS NULL AS review_text_missing,
    CAST(length(review_text) AS INTEGER) AS review_length,
    skin_tone, eye_color, skin_type, hair_color, product_id, product_name,
    array_to_string(list_transform(string_split(lower(brand_name), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS brand_name,
    price_usd
  FROM deduped
),
product_ids AS (SELECT DISTINCT product_id FROM catalogue WHERE product_id IS NOT NULL),
matched AS (SELECT * FROM clean WHERE product_id IN (SELECT product_id FROM product_ids)),
product_dims AS (
  SELECT product_id, min(product_name) AS product_name, min(brand_name) AS brand_name,
    min(brand_id) AS brand_id, min(reviews) AS reviews, min(price_usd) AS price_usd,
    min(primary_category) AS primary_category, min(secondary_category) AS secondary_category,
    min(tertiary_category) AS tertiary_category
  FROM catalogue GROUP BY product_id
)
"""

PRODUCT_SUMMARY = PREPARED + """
SELECT d.product_id, d.product_name, d.brand_name, avg(m.rating) AS avg_rating,
  CAST(count(*) AS BIGINT) AS total_reviews
FROM matched m JOIN product_dims d USING (product_id)
GROUP BY d.product_id, d.product_name, d.brand_name
"""

REVIEW_ROW_COUNT = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM reviews"

SIZE_NULL_COUNT = "SELECT CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS null_count FROM product_info"

MEAN_RATING = """
SELECT avg(CASE WHEN regexp_full_match(rating, '[0-9.]+') THEN TRY_CAST(rating AS DOUBLE) END) AS mean_rating
FROM reviews
"""

DISTINCT_BRANDS = "SELECT DISTINCT brand_name FROM product_info"

DUPLICATE_REVIEW_REPORT = PREPARED + """
SELECT review_id, CAST(count(*) AS BIGINT) AS copies FROM nonempty GROUP BY review_id HAVING count(*) > 1
"""

DECLARED_REVIEWS_BY_NAME = PREPARED + """
SELECT product_name, CAST(sum(reviews) AS BIGINT) AS total_reviews FROM catalogue GROUP BY product_name
"""

CATALOG_RATING_BY_NAME = PREPARED + """
SELECT product_name, avg(rating) AS avg_rating FROM catalogue GROUP BY product_name
"""

AVG_PRICE_BY_BRAND = "SELECT brand_name, avg(price_usd) AS avg_price FROM product_info GROUP BY brand_name"

TOP_BRANDS = PREPARED + """
SELECT brand_name, CAST(count(product_name) AS BIGINT) AS highest_products FROM catalogue
GROUP BY brand_name ORDER BY highest_products DESC, brand_name ASC NULLS LAST LIMIT 10
"""

PRODUCTS_ABOVE_PRICE = PREPARED + "SELECT * FROM catalogue WHERE price_usd > 2000"

SKINCARE_PRODUCTS = PREPARED + "SELECT * FROM catalogue WHERE primary_category = 'Skincare'"

PRICE_BAND = PREPARED + """
SELECT *, CASE WHEN price_usd < 1000 THEN 'Low' WHEN price_usd <= 3000 THEN 'Medium'
               WHEN price_usd > 3000 THEN 'High' END AS price_category
FROM catalogue
"""

PRICE_BAND_AS_WRITTEN = PREPARED + """
SELECT *, CASE WHEN price_usd < 1000 THEN 'Low' WHEN price_usd > 1000 AND price_usd < 3000 THEN 'Medium price'
               ELSE 'High' END AS price_category
FROM catalogue
"""

REVIEW_COUNT_BY_PRODUCT = PREPARED + """
SELECT product_id, CAST(count(*) AS BIGINT) AS review_count FROM matched GROUP BY product_id
"""

AVG_RATING_BY_NAME = PREPARED + """
SELECT c.product_name, avg(r.rating) AS avg_rating FROM catalogue c JOIN clean r USING (product_id)
GROUP BY c.product_name
"""

REVIEW_COUNT_BY_CATEGORY = PREPARED + """
SELECT c.tertiary_category, CAST(count(*) AS BIGINT) AS total_reviews FROM catalogue c JOIN clean r USING (product_id)
GROUP BY c.tertiary_category
"""

JOINED_COUNTER_BY_CATEGORY = PREPARED + """
SELECT c.tertiary_category, CAST(sum(c.reviews) AS BIGINT) AS total_reviews
FROM catalogue c JOIN clean r USING (product_id) GROUP BY c.tertiary_category
"""

BRAND_PERFORMANCE = PREPARED + """
SELECT l.brand_name, CAST(count(DISTINCT l.product_id) AS BIGINT) AS reviewed_products,
  CAST(count(*) AS BIGINT) AS review_count, avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT brand_name, product_id FROM catalogue) l JOIN clean r USING (product_id)
GROUP BY l.brand_name
"""

PRODUCTS_WITHOUT_REVIEWS = PREPARED + """
SELECT * FROM catalogue c WHERE NOT EXISTS (SELECT 1 FROM clean r WHERE r.product_id = c.product_id)
"""

ORPHAN_REVIEWS = PREPARED + """
SELECT * FROM clean r WHERE NOT EXISTS (SELECT 1 FROM product_ids p WHERE p.product_id = r.product_id)
"""

REVIEW_DETAILS = PREPARED + """
SELECT c.product_name, c.brand_name, r.rating FROM catalogue c JOIN clean r USING (product_id)
"""

RATING_DISTRIBUTION = PREPARED + """
SELECT product_id,
  CAST(count(*) FILTER (WHERE rating = 1.0) AS BIGINT) AS stars_1,
  CAST(count(*) FILTER (WHERE rating = 2.0) AS BIGINT) AS stars_2,
  CAST(count(*) FILTER (WHERE rating = 3.0) AS BIGINT) AS stars_3,
  CAST(count(*) FILTER (WHERE rating = 4.0) AS BIGINT) AS stars_4,
  CAST(count(*) FILTER (WHERE rating = 5.0) AS BIGINT) AS stars_5,
  CAST(count(*) FILTER (WHERE rating IS NULL OR rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS BIGINT) AS other_ratings
FROM matched GROUP BY product_id
"""

RECOMMENDATION_RATE_BY_PRODUCT = PREPARED + """
SELECT product_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(is_recommended) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE is_recommended = 1.0) AS BIGINT) AS recommended,
  CASE WHEN count(is_recommended) > 0
       THEN count(*) FILTER (WHERE is_recommended = 1.0) / count(is_recommended) END AS recommend_rate
FROM matched GROUP BY product_id
"""

REVIEWER_ACTIVITY = PREPARED + """
SELECT author_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
  avg(rating) AS avg_rating, min(submission_time) AS first_review, max(submission_time) AS last_review,
  avg(is_recommended) AS recommend_rate
FROM clean WHERE author_id IS NOT NULL GROUP BY author_id
"""

SKIN_TYPE_RATINGS = PREPARED + """
SELECT product_id, skin_type, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS avg_rating
FROM matched GROUP BY product_id, skin_type
"""

DECLARED_VS_ACTUAL_REVIEWS = PREPARED + """
SELECT d.product_id, d.reviews AS declared_reviews, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_reviews,
  CAST(coalesce(a.n, 0) - d.reviews AS BIGINT) AS difference
FROM product_dims d LEFT JOIN (SELECT product_id, count(*) AS n FROM clean GROUP BY product_id) a USING (product_id)
"""

RATINGS_BY_PRODUCT = """
, ratings AS (
  SELECT c.product_id, c.product_name, c.primary_category, s.avg_rating
  FROM (SELECT DISTINCT product_id, product_name, primary_category FROM catalogue) c
  JOIN (SELECT product_id, avg(rating) AS avg_rating FROM matched GROUP BY product_id) s USING (product_id)
)
"""

BEST_PRODUCT_PER_CATEGORY = PREPARED + RATINGS_BY_PRODUCT + """
SELECT product_id, product_name, primary_category, avg_rating, CAST(1 AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_category
    ORDER BY round(avg_rating, 6) DESC NULLS LAST, product_id ASC, product_name ASC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
"""

RANK_IN_CATEGORY = PREPARED + RATINGS_BY_PRODUCT + """
SELECT *, CAST(rank() OVER (PARTITION BY primary_category ORDER BY round(avg_rating, 6) DESC NULLS LAST) AS INTEGER) AS rank
FROM ratings
"""

DENSE_RANK_IN_CATEGORY = PREPARED + RATINGS_BY_PRODUCT + """
SELECT *, CAST(dense_rank() OVER (PARTITION BY primary_category ORDER BY round(avg_rating, 6) DESC NULLS LAST) AS INTEGER) AS rank
FROM ratings
"""

POSITION_IN_CATEGORY = PREPARED + """
SELECT CAST(row_number() OVER (PARTITION BY primary_category
         ORDER BY round(avg_rating, 6) DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
  product_name, primary_category, avg_rating
FROM (SELECT c.product_name, c.primary_category, avg(r.rating) AS avg_rating
      FROM catalogue c JOIN clean r USING (product_id) GROUP BY c.product_name, c.primary_category)
"""

TOP_PRODUCTS_PER_BRAND = PREPARED + """
SELECT product_name, brand_name, avg_rating, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand_name
           ORDER BY round(avg_rating, 6) DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT c.product_name, c.brand_name, avg(r.rating) AS avg_rating
        FROM catalogue c JOIN clean r USING (product_id) GROUP BY c.product_name, c.brand_name))
WHERE rank <= 3
"""

LATEST_REVIEW = PREPARED + """
SELECT d.product_name, m.review_title, m.submission_time, m.product_id, CAST(1 AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY submission_time DESC NULLS LAST, review_id DESC) AS rn FROM matched) m
JOIN product_dims d USING (product_id) WHERE rn = 1
"""

RUNNING_REVIEW_COUNT = PREPARED + """
SELECT m.product_id, d.product_name, m.review_id, m.submission_time, d.reviews AS review_count,
  CAST(row_number() OVER (PARTITION BY m.product_id
       ORDER BY m.submission_time ASC NULLS FIRST, m.review_id ASC) AS BIGINT) AS running_total_reviews
FROM matched m JOIN product_dims d USING (product_id)
"""

RATING_CHANGE = PREPARED + """
SELECT m.product_id, d.product_name, m.review_id, m.submission_time, m.rating,
  lag(m.rating) OVER w AS previous_rating, m.rating - lag(m.rating) OVER w AS rating_difference
FROM matched m JOIN product_dims d USING (product_id)
WINDOW w AS (PARTITION BY m.product_id ORDER BY m.submission_time ASC NULLS FIRST, m.review_id ASC)
"""

RUNNING_AVERAGE_RATING = PREPARED + """
SELECT m.product_id, d.product_name, m.review_id, m.submission_time, m.rating,
  avg(m.rating) OVER (PARTITION BY m.product_id ORDER BY m.submission_time ASC NULLS FIRST, m.review_id ASC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg_rating
FROM matched m JOIN product_dims d USING (product_id)
"""

DAYS_BETWEEN_REVIEWS = PREPARED + """
SELECT product_id, review_id, submission_time,
  CAST(submission_time - lag(submission_time) OVER w AS INTEGER) AS days_since_previous,
  CAST(lead(submission_time) OVER w - submission_time AS INTEGER) AS days_to_next
FROM matched WHERE submission_time IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY submission_time, review_id)
"""

STRICT_SUBMISSION_DATES = PREPARED + """
SELECT review_id, submission_time,
  CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(submission_time AS DATE) END AS submission_date
FROM nonempty
"""

CLEAN_REVIEWS = PREPARED + "SELECT * FROM clean"

MONTHLY_BRAND_RATINGS = PREPARED + """
SELECT s.brand_id, b.brand_name, s.month, s.reviews, s.avg_rating FROM (
  SELECT d.brand_id, CAST(date_trunc('month', m.submission_time) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS reviews, avg(m.rating) AS avg_rating
  FROM matched m JOIN product_dims d USING (product_id)
  WHERE m.submission_time IS NOT NULL AND d.brand_id IS NOT NULL
  GROUP BY d.brand_id, month) s
LEFT JOIN brands b USING (brand_id)
"""

PRICE_BAND_RATINGS = PREPARED + """
SELECT CASE WHEN d.price_usd < 1000 THEN 'Low' WHEN d.price_usd <= 3000 THEN 'Medium'
            WHEN d.price_usd > 3000 THEN 'High' END AS price_category,
  CAST(count(DISTINCT m.product_id) AS BIGINT) AS products, CAST(count(*) AS BIGINT) AS reviews,
  avg(m.rating) AS avg_rating
FROM matched m JOIN product_dims d USING (product_id) GROUP BY price_category
"""

REVIEW_TEXT_STATS_BY_CATEGORY = PREPARED + """
SELECT d.primary_category, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE m.review_text_missing) AS BIGINT) AS missing_text,
  avg(m.review_length) AS avg_length, max(m.review_length) AS max_length
FROM matched m JOIN product_dims d USING (product_id) GROUP BY d.primary_category
"""

CATEGORY_ENGAGEMENT = PREPARED + """
SELECT CAST(3 - (grouping(d.primary_category) + grouping(d.secondary_category) + grouping(d.tertiary_category)) AS INTEGER) AS level,
  d.primary_category, d.secondary_category, d.tertiary_category,
  CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT m.author_id) AS BIGINT) AS reviewers,
  CAST(count(DISTINCT m.product_id) AS BIGINT) AS products, avg(m.rating) AS avg_rating
FROM matched m JOIN product_dims d USING (product_id)
GROUP BY ROLLUP (d.primary_category, d.secondary_category, d.tertiary_category)
"""

_REVIEW_SIDE = "r.* EXCLUDE (product_id) RENAME (product_name AS review_product_name, brand_name AS review_brand_name, price_usd AS review_price_usd)"

LOAD_CATALOGUE = PREPARED + "SELECT * FROM catalogue"

FIVE_STAR_REVIEWS = PREPARED + "SELECT * FROM clean WHERE rating = 5.0"

INVALID_RATINGS = """
SELECT * FROM reviews WHERE rating IS NOT NULL AND NOT coalesce(regexp_full_match(rating, '[0-9.]+')
  AND TRY_CAST(rating AS DOUBLE) IS NOT NULL, false)
"""

ENRICHED_REVIEWS = PREPARED + f"""
SELECT c.product_id, c.* EXCLUDE (product_id) RENAME (rating AS catalog_rating), {_REVIEW_SIDE}
FROM catalogue c JOIN clean r ON c.product_id = r.product_id
"""

JOIN_ALL_COLUMNS = PREPARED + f"""
SELECT c.* RENAME (rating AS catalog_rating), {_REVIEW_SIDE}, r.product_id AS review_product_id
FROM catalogue c JOIN clean r ON c.product_id = r.product_id
"""

ALL_PRODUCTS_WITH_REVIEWS = PREPARED + f"""
SELECT c.product_id, c.* EXCLUDE (product_id) RENAME (rating AS catalog_rating), {_REVIEW_SIDE}
FROM catalogue c LEFT JOIN clean r ON c.product_id = r.product_id
"""

UNTITLED_OR_UNREVIEWED = PREPARED + """
SELECT c.product_name, r.review_title FROM catalogue c LEFT JOIN clean r ON c.product_id = r.product_id
WHERE r.review_title IS NULL
"""

LATEST_REVIEW_PER_AUTHOR_PRODUCT = PREPARED + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id, product_id
    ORDER BY submission_time DESC NULLS LAST, review_id DESC) AS rn
  FROM clean WHERE author_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1
"""

_SUMMARY_ROWS = """
, summary AS (
  SELECT d.product_id, d.product_name, d.brand_name, avg(m.rating) AS avg_rating,
    CAST(count(*) AS BIGINT) AS total_reviews
  FROM matched m JOIN product_dims d USING (product_id)
  GROUP BY d.product_id, d.product_name, d.brand_name
)
"""

HIGHEST_RATED_PRODUCTS = PREPARED + _SUMMARY_ROWS + """
SELECT *, CAST(row_number() OVER (ORDER BY round(avg_rating, 6) DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM summary WHERE total_reviews >= 1 ORDER BY rank LIMIT 10
"""

LOWEST_RATED_PRODUCTS = PREPARED + _SUMMARY_ROWS + """
SELECT *, CAST(row_number() OVER (ORDER BY round(avg_rating, 6) ASC NULLS LAST, product_id) AS INTEGER) AS rank
FROM summary WHERE total_reviews >= 1 ORDER BY rank LIMIT 10
"""

TRENDING_PRODUCTS = PREPARED + """
, recent AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS recent_reviews FROM matched
  WHERE submission_time BETWEEN (SELECT max(submission_time) FROM matched) - INTERVAL 90 DAY
                            AND (SELECT max(submission_time) FROM matched)
  GROUP BY product_id
)
SELECT r.product_id, d.product_name, r.recent_reviews,
  CAST(row_number() OVER (ORDER BY r.recent_reviews DESC, r.product_id) AS INTEGER) AS rank
FROM recent r JOIN product_dims d USING (product_id) ORDER BY rank LIMIT 10
"""

BRAND_NAME_VARIANTS = """
WITH spellings AS (
  SELECT brand_name AS raw_brand,
    trim(array_to_string(list_transform(string_split(lower(brand_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
         e' \\t\\n\\r\\x0b\\x0c') AS standard_brand,
    CAST(count(*) AS BIGINT) AS rows
  FROM reviews WHERE brand_name IS NOT NULL GROUP BY brand_name
)
SELECT raw_brand, standard_brand, rows FROM spellings
WHERE standard_brand IN (SELECT standard_brand FROM spellings GROUP BY standard_brand HAVING count(*) >= 2)
"""

BRAND_NAME_MISMATCH = PREPARED + """
, pairs AS (
  SELECT m.review_id, m.product_id,
    trim(m.brand_name, e' \\t\\n\\r\\x0b\\x0c') AS review_brand_name,
    trim(array_to_string(list_transform(string_split(lower(d.brand_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
         e' \\t\\n\\r\\x0b\\x0c') AS catalog_brand_name
  FROM matched m JOIN product_dims d USING (product_id)
)
SELECT * FROM pairs
WHERE review_brand_name IS NOT NULL AND catalog_brand_name IS NOT NULL AND review_brand_name <> catalog_brand_name
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIMMED = "trim({c}, e' \\t\\n\\r\\x0b\\x0c')"
# Per intended type: SQL that is true when a non-null text value converts.
_CONVERTS = {
    "double": "regexp_full_match(" + _TRIMMED + ", '" + _DECIMAL + "')",
    "int": "(regexp_full_match(" + _TRIMMED + ", '[+-]?[0-9]+') AND TRY_CAST(" + _TRIMMED + " AS INTEGER) IS NOT NULL)",
    "date": "(regexp_full_match(" + _TRIMMED + ", '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?', 's')"
    " AND TRY_CAST(regexp_extract(" + _TRIMMED + ", '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) IS NOT NULL)",
}


def _null_profile(table: str, schema: T.StructType) -> str:
    counts = ", ".join(f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS {f.name}" for f in schema.fields)
    return f"SELECT {counts} FROM {table}"


def _conformance(table: str, schema: T.StructType, expected: dict[str, str]) -> str:
    parts = []
    for f in schema.fields:
        stored = f.dataType.simpleString()
        target = expected.get(f.name, stored)
        failed = "0" if target == stored else (
            f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND NOT coalesce({_CONVERTS[target].format(c=f.name)}, false))"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{stored}' AS stored_type, "
            f"'{target}' AS expected_type, CAST(count({f.name}) AS BIGINT) AS non_null, "
            f"CAST({failed} AS BIGINT) AS failed FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


REVIEW_NULL_PROFILE = _null_profile("reviews", REVIEW_SCHEMA)

CATALOGUE_NULL_PROFILE = _null_profile("product_info", PRODUCT_SCHEMA)

TYPE_CONFORMANCE = (
    _conformance("reviews", REVIEW_SCHEMA, EXPECTED_TYPES["reviews"])
    + "\nUNION ALL\n"
    + _conformance("product_info", PRODUCT_SCHEMA, EXPECTED_TYPES["product_info"])
)

# Query name -> reference SQL, for the reports stated above.
PRICE_AT_REVIEW = PREPARED + """
SELECT c.review_id, c.product_id, c.submission_time, c.price_usd, k.price_usd AS known_price,
  k.submission_time AS known_since, c.price_usd - k.price_usd AS price_change
FROM clean c LEFT JOIN LATERAL (
  SELECT e.price_usd, e.submission_time FROM clean e
  WHERE e.product_id = c.product_id AND e.submission_time < c.submission_time AND e.price_usd IS NOT NULL
  ORDER BY e.submission_time DESC, e.review_id DESC LIMIT 1) k ON true
WHERE c.product_id IS NOT NULL AND c.submission_time IS NOT NULL
"""

REVIEW_BURSTS = PREPARED + """,
dated AS (SELECT product_id, submission_time AS day, rating FROM matched WHERE submission_time IS NOT NULL),
spans AS (
  SELECT d.product_id, d.day, count(*) FILTER (o.day > d.day - 7) AS recent, count(*) FILTER (o.day <= d.day - 7) / 12 AS usual
  FROM (SELECT DISTINCT product_id, day FROM dated) d
  JOIN dated o ON o.product_id = d.product_id AND o.day BETWEEN d.day - 90 AND d.day
  GROUP BY ALL
),
busy AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY product_id ORDER BY day) > 7, true) AS opens
  FROM spans WHERE recent >= 5 AND recent > 3 * usual
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY product_id ORDER BY day) AS burst FROM busy),
bursts AS (
  SELECT product_id, min(day) AS burst_start, max(day) AS burst_end, max(recent) AS peak
  FROM numbered GROUP BY product_id, burst
)
SELECT b.product_id, burst_start, burst_end, count(*) AS reviews, avg(rating) AS avg_rating, peak
FROM bursts b JOIN dated d ON d.product_id = b.product_id AND d.day BETWEEN burst_start AND burst_end
GROUP BY b.product_id, burst_start, burst_end, peak
"""

REVIEWER_RETENTION = PREPARED + r"""
, months AS (
  SELECT DISTINCT author_id, date_trunc('month', submission_time) AS month
  FROM clean WHERE author_id IS NOT NULL AND submission_time IS NOT NULL
),
firsts AS (SELECT author_id, min(month) AS first_month FROM months GROUP BY author_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month)
SELECT first_month::DATE AS first_month, date_diff('month', first_month, month)::INTEGER AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS active_reviewers,
       count(*) / any_value(cohort_size) AS retention
FROM months JOIN firsts USING (author_id) JOIN sizes USING (first_month)
GROUP BY first_month, month
"""


BY_QUERY = {
    "product_summary": PRODUCT_SUMMARY,
    "review_row_count": REVIEW_ROW_COUNT,
    "size_null_count": SIZE_NULL_COUNT,
    "mean_rating": MEAN_RATING,
    "distinct_brands": DISTINCT_BRANDS,
    "duplicate_review_report": DUPLICATE_REVIEW_REPORT,
    "declared_reviews_by_name": DECLARED_REVIEWS_BY_NAME,
    "catalog_rating_by_name": CATALOG_RATING_BY_NAME,
    "avg_price_by_brand": AVG_PRICE_BY_BRAND,
    "top_brands": TOP_BRANDS,
    "products_above_price": PRODUCTS_ABOVE_PRICE,
    "skincare_products": SKINCARE_PRODUCTS,
    "price_band": PRICE_BAND,
    "price_band_as_written": PRICE_BAND_AS_WRITTEN,
    "review_count_by_product": REVIEW_COUNT_BY_PRODUCT,
    "avg_rating_by_name": AVG_RATING_BY_NAME,
    "review_count_by_category": REVIEW_COUNT_BY_CATEGORY,
    "joined_counter_by_category": JOINED_COUNTER_BY_CATEGORY,
    "brand_performance": BRAND_PERFORMANCE,
    "products_without_reviews": PRODUCTS_WITHOUT_REVIEWS,
    "orphan_reviews": ORPHAN_REVIEWS,
    "review_details": REVIEW_DETAILS,
    "rating_distribution": RATING_DISTRIBUTION,
    "recommendation_rate_by_product": RECOMMENDATION_RATE_BY_PRODUCT,
    "reviewer_activity": REVIEWER_ACTIVITY,
    "skin_type_ratings": SKIN_TYPE_RATINGS,
    "declared_vs_actual_reviews": DECLARED_VS_ACTUAL_REVIEWS,
    "best_product_per_category": BEST_PRODUCT_PER_CATEGORY,
    "rank_in_category": RANK_IN_CATEGORY,
    "dense_rank_in_category": DENSE_RANK_IN_CATEGORY,
    "position_in_category": POSITION_IN_CATEGORY,
    "top_products_per_brand": TOP_PRODUCTS_PER_BRAND,
    "latest_review": LATEST_REVIEW,
    "running_review_count": RUNNING_REVIEW_COUNT,
    "rating_change": RATING_CHANGE,
    "running_average_rating": RUNNING_AVERAGE_RATING,
    "days_between_reviews": DAYS_BETWEEN_REVIEWS,
    "strict_submission_dates": STRICT_SUBMISSION_DATES,
    "clean_reviews": CLEAN_REVIEWS,
    "monthly_brand_ratings": MONTHLY_BRAND_RATINGS,
    "price_band_ratings": PRICE_BAND_RATINGS,
    "review_text_stats_by_category": REVIEW_TEXT_STATS_BY_CATEGORY,
    "category_engagement": CATEGORY_ENGAGEMENT,
    "load_catalogue": LOAD_CATALOGUE,
    "five_star_reviews": FIVE_STAR_REVIEWS,
    "invalid_ratings": INVALID_RATINGS,
    "enriched_reviews": ENRICHED_REVIEWS,
    "join_all_columns": JOIN_ALL_COLUMNS,
    "all_products_with_reviews": ALL_PRODUCTS_WITH_REVIEWS,
    "untitled_or_unreviewed": UNTITLED_OR_UNREVIEWED,
    "latest_review_per_author_product": LATEST_REVIEW_PER_AUTHOR_PRODUCT,
    "highest_rated_products": HIGHEST_RATED_PRODUCTS,
    "lowest_rated_products": LOWEST_RATED_PRODUCTS,
    "trending_products": TRENDING_PRODUCTS,
    "brand_name_variants": BRAND_NAME_VARIANTS,
    "brand_name_mismatch": BRAND_NAME_MISMATCH,
    "review_null_profile": REVIEW_NULL_PROFILE,
    "catalogue_null_profile": CATALOGUE_NULL_PROFILE,
    "type_conformance": TYPE_CONFORMANCE,
    "price_at_review": PRICE_AT_REVIEW,
    "review_bursts": REVIEW_BURSTS,
    "reviewer_retention": REVIEWER_RETENTION,
}
