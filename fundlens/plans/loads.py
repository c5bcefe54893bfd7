"""Load jobs: research feeds, internal ratings, target prices and the vendor price vector.

A load computes its change set against the stored tables, materialises it
once (so ids and counts cannot change under a retried task), appends it and
returns it. Appended rows go to the table's delta folder under
``delta_root`` and are read back together with the base table, so running a
load twice appends nothing the second time. Without ``delta_root`` a new
folder under the cluster's shared folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.operators import changes, feeds, versions
from fundlens.plans.context import REVIEW_SQL, review
from fundlens.plans.master import LATEST_GSCORES_SQL, RATING_SCALE_CTE
from fundlens.session import materialize, shared_dir
from fundlens.sources.sinks import append, append_rejects
from fundlens.sources.tables import Tables


def _tables(spark: SparkSession, root: str, delta_root: str | None = None) -> Tables:
    return Tables(spark, root, delta_root)


def _delta(spark: SparkSession, delta_root: str | None) -> str:
    return delta_root or f"{shared_dir(spark)}/delta-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- research feed


def feed_targets(spark: SparkSession, root: str) -> DataFrame:
    """Live target prices and recommendations from the research feed, averaged per issuer and
    forecast date."""
    return feeds.feed_targets(_tables(spark, root))


def feed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Live internal-rating values from the research feed, one row per list element, as stored."""
    return feeds.feed_ratings(_tables(spark, root))


def normalize_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The newest live internal rating per issuer on the rating scale, copied to each of the
    issuer's bonds."""
    return feeds.normalize_ratings(_tables(spark, root))


def rating_changes(spark: SparkSession, root: str, delta_root: str | None = None) -> DataFrame:
    """Normalized internal ratings that are new or differ from the newest stored internal
    rating."""
    return changes.rating_changes(_tables(spark, root, delta_root))


def _rating_load(spark: SparkSession, root: str, delta_root: str | None, dry_run: bool):
    delta = _delta(spark, delta_root)
    t = _tables(spark, root, delta)
    rows = materialize(changes.rating_rows(
        changes.rating_changes(t), "issuer_id", F.col("old_score").alias("old_grade"),
        F.col("notch").alias("rating_new"), F.col("old_notch").alias("rating_old"),
    ))
    # Rows already stored exactly (same security, source, date and grade) are never appended twice.
    fresh = changes.not_stored(
        rows, t.ratings, ["security_id", "source_id", "date", "grade_min"]
    )
    stored_rows = materialize(changes.with_new_row_ids(fresh, t.ratings))
    if not dry_run:
        append(stored_rows.select("row_id", *changes.RATING_ROW_COLUMNS), t.delta_path("ratings"))
    return rows


def rating_load(spark: SparkSession, root: str, delta_root: str | None = None,
                dry_run: bool = False) -> DataFrame:
    """Internal-rating changes shaped as ``ratings`` rows, one per change.

    The rows not stored yet are appended to ``ratings`` with new row ids
    (unless ``dry_run``); the result is the change set without ids.
    """
    rows = _rating_load(spark, root, delta_root, dry_run)
    return rows.select(*changes.RATING_ROW_COLUMNS)


def internal_rating_load(spark: SparkSession, root: str, delta_root: str | None = None,
                         dry_run: bool = False) -> DataFrame:
    """Feed ratings for bonds that differ from the stored ones, appended to ``ratings``.

    Returns every changed row with the old grade and both notches.
    """
    rows = _rating_load(spark, root, delta_root, dry_run)
    return rows.select(
        "security_id", "issuer_id", *changes.RATING_ROW_COLUMNS[1:],
        "old_grade", "rating_new", "rating_old",
    )


# ---------------------------------------------------------------- target prices


def target_changes(spark: SparkSession, root: str, tol: float = config.TARGET_CHANGE_TOL) -> DataFrame:
    """Live feed targets compared by issuer with the newest stored target, classed as new or
    changed."""
    return changes.target_changes(_tables(spark, root), tol)


def _target_load(spark: SparkSession, root: str, delta_root: str | None, dry_run: bool,
                 tol: float = config.TARGET_CHANGE_TOL, rated_only: bool = True) -> DataFrame:
    delta = _delta(spark, delta_root)
    t = _tables(spark, root, delta)
    rows = materialize(changes.target_rows(t, changes.target_changes(t, tol, rated_only)))
    if not dry_run:
        # A mean price can differ in its last digit from run to run, so prices within the
        # tolerance count as stored.
        stored = t.targets.select("security_id", "date", F.col("target_price").alias("stored_price"))
        same = (rows["security_id"] == stored["security_id"]) & (rows["date"] == stored["date"]) & (
            F.abs(rows["target_price"] - stored["stored_price"]) <= tol * rows["target_price"]
        )
        fresh = rows.join(stored, same, "left_anti")
        with_ids = materialize(
            changes.with_new_row_ids(fresh.select(*changes.TARGET_ROW_COLUMNS), t.targets)
        )
        append(with_ids.select("row_id", *changes.TARGET_ROW_COLUMNS), t.delta_path("targets"))
    return rows


def target_load(spark: SparkSession, root: str, delta_root: str | None = None,
                dry_run: bool = False) -> DataFrame:
    """Changed and new feed targets as target rows, appended unless ``dry_run``."""
    rows = _target_load(spark, root, delta_root, dry_run)
    return rows.select("security_id", "recommendation_id", "target_price", "date", "change_type")


def target_price_load(spark: SparkSession, root: str, delta_root: str | None = None,
                      dry_run: bool = False) -> DataFrame:
    """The full target load: compare the feed with the newest stored targets, with or without
    a recommendation, and append the changes."""
    rows = _target_load(spark, root, delta_root, dry_run, rated_only=False)
    return rows.select(
        "security_id", "issuer_id", "change_type", "target_price", "recommendation_id",
        "date", "old_target_price",
    )


def check_pending_targets(spark: SparkSession, root: str, end=None,
                          delta_root: str | None = None) -> DataFrame:
    """Whether feed target changes wait to be loaded; pending and today's loaded counts.

    With ``delta_root`` the rows earlier loads appended there count as stored.
    """
    t = _tables(spark, root, delta_root)
    day = end or review(spark, root).end
    pending = changes.target_rows(t, changes.target_changes(t)).agg(F.count(F.lit(1))).scalar()
    loaded = t.targets.where(F.col("date") == F.lit(day)).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        pending.alias("pending"), loaded.alias("loaded_today"), (pending == 0).alias("passed")
    )


# ---------------------------------------------------------------- vendor prices


def vendor_universe(spark: SparkSession, root: str) -> DataFrame:
    """Securities priced from the local vendor's price vector."""
    return changes.vendor_universe(_tables(spark, root))


def vendor_prices(spark: SparkSession, root: str, start=None, end=None,
                  source_id: int = config.SOURCE_VENDOR) -> DataFrame:
    """Vendor quotes of the range turned into price rows by type code, newest file first."""
    r = review(spark, root)
    return changes.vendor_prices(_tables(spark, root), start or r.start, end or r.end, source_id)


def price_versions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Vendor prices of all quote dates, or of a range, with the days on which each was known."""
    return versions.price_versions(_tables(spark, root), start, end)


def missing_prices(spark: SparkSession, root: str, start=None, end=None,
                   source_id: int = config.SOURCE_VENDOR, delta_root: str | None = None) -> DataFrame:
    """Vendor price rows whose key is not stored yet."""
    r = review(spark, root)
    t = _tables(spark, root, delta_root)
    return changes.missing_prices(t, start or r.start, end or r.end, source_id)


def vendor_rejects(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Vendor quotes of the range that cannot be loaded, with the first failing reason."""
    r = review(spark, root)
    return changes.vendor_rejects(_tables(spark, root), start or r.start, end or r.end)


def vendor_price_load(spark: SparkSession, root: str, start=None, end=None,
                      source_id: int = config.SOURCE_VENDOR, delta_root: str | None = None,
                      rejects_out: str | None = None) -> DataFrame:
    """Append the vendor vector's price rows that are not stored yet; returns them.

    Quotes that cannot be loaded are appended to ``rejects_out`` (or a
    ``vendor_rejects`` folder beside the appended rows) partitioned by reason,
    stamped with the load time.
    """
    r = review(spark, root)
    delta = _delta(spark, delta_root)
    t = _tables(spark, root, delta)
    lo, hi = start or r.start, end or r.end
    rows = materialize(changes.missing_prices(t, lo, hi, source_id))
    append(rows.select(*changes.PRICE_KEY, "price",
                       F.current_timestamp().cast("timestamp_ntz").alias("loaded_at")),
           t.delta_path("prices"))
    append_rejects(changes.vendor_rejects(t, lo, hi), rejects_out or f"{delta}/vendor_rejects")
    return rows


# ---------------------------------------------------------------- governance scores and volumes


def feed_gscores(spark: SparkSession, root: str, esg_forms: DataFrame | None = None) -> DataFrame:
    """Newest scored ESG form per issuer (from the delivered forms unless passed)."""
    return feeds.feed_gscores(_tables(spark, root).input("esg_forms", esg_forms))


def gscore_feed_changes(spark: SparkSession, root: str, esg_forms: DataFrame | None = None,
                        tol: float | None = None, delta_root: str | None = None) -> DataFrame:
    """ESG form scores for issuers that are unscored or have a newer form."""
    t = _tables(spark, root, delta_root)
    return changes.gscore_feed_changes(t, t.input("esg_forms", esg_forms), tol)


def gscore_file_changes(spark: SparkSession, root: str, upload: DataFrame | None = None,
                        tol: float = config.GSCORE_FILE_TOL,
                        delta_root: str | None = None) -> DataFrame:
    """Upload-file scores that are new or moved by more than ``tol``."""
    t = _tables(spark, root, delta_root)
    return changes.gscore_file_changes(t, t.input("gscore_upload", upload), tol)


def _append_gscores(t: Tables, found: DataFrame, dry_run: bool) -> DataFrame:
    """Give the change set row ids, append it to ``gscores`` unless ``dry_run``, return it."""
    fresh = changes.not_stored(found, t.gscores, changes.GSCORE_ROW_COLUMNS)
    rows = materialize(changes.with_new_row_ids(fresh, t.gscores))
    if not dry_run:
        append(rows.select("row_id", *changes.GSCORE_ROW_COLUMNS), t.delta_path("gscores"))
    return rows.select("row_id", *[c for c in found.columns])


def gscore_feed_load(spark: SparkSession, root: str, esg_forms: DataFrame | None = None,
                     tol: float | None = None, delta_root: str | None = None,
                     dry_run: bool = False) -> DataFrame:
    """Append the newest ESG form scores of unscored issuers and of newer forms to ``gscores``."""
    t = _tables(spark, root, _delta(spark, delta_root))
    found = changes.gscore_feed_changes(t, t.input("esg_forms", esg_forms), tol)
    return _append_gscores(t, found, dry_run)


def gscore_file_load(spark: SparkSession, root: str, upload: DataFrame | None = None,
                     tol: float = config.GSCORE_FILE_TOL, delta_root: str | None = None,
                     dry_run: bool = False) -> DataFrame:
    """Append an upload file's new and moved governance scores to ``gscores``."""
    t = _tables(spark, root, _delta(spark, delta_root))
    found = changes.gscore_file_changes(t, t.input("gscore_upload", upload), tol)
    return _append_gscores(t, found, dry_run)


def volume_load(spark: SparkSession, root: str, equity_volumes: DataFrame | None = None,
                bond_volumes: DataFrame | None = None, delta_root: str | None = None,
                dry_run: bool = False, equity_column: str = "volume_usd",
                bond_column: str = "volume_usd") -> DataFrame:
    """Append traded volumes from the equity and bond files as source-1, type-7
    price rows whose key is not stored yet; returns the appended rows."""
    t = _tables(spark, root, _delta(spark, delta_root))
    rows = materialize(changes.missing_volumes(
        t, t.input("equity_volumes", equity_volumes), t.input("bond_volumes", bond_volumes),
        equity_column=equity_column, bond_column=bond_column,
    ))
    if not dry_run:
        append(rows.select(*changes.PRICE_KEY, "price",
                           F.current_timestamp().cast("timestamp_ntz").alias("loaded_at")),
               t.delta_path("prices"))
    return rows


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_VALUE_SQL = (
    "CASE WHEN regexp_matches(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(v AS DOUBLE) END"
)
_STRIP_SQL = "regexp_replace(e.value, '^\\s+|\\s+$', '', 'g')"

FEED_TARGETS_SQL = f"""
WITH items AS (
  SELECT d.issuer_id, i.issuer_alias, d.forecast_date, d.account_id,
         replace(replace(replace({_STRIP_SQL}, 'HOLD', '0'), 'BUY', '1'), 'SELL', '-1') AS v
  FROM estimates d JOIN issuers i ON i.issuer_id = d.issuer_id,
       unnest(d.estimates) AS u(e)
  WHERE d.current = 1 AND d.account_id IN (39, 43)
),
nums AS (SELECT *, {_VALUE_SQL} AS x FROM items)
SELECT issuer_id, issuer_alias, forecast_date,
       avg(CASE WHEN account_id = 39 THEN x END) AS target_price,
       avg(CASE WHEN account_id = 43 THEN x END) AS recommendation
FROM nums WHERE x IS NOT NULL GROUP BY 1, 2, 3
"""

FEED_RATINGS_SQL = """
SELECT d.estimate_id, CAST(u.pos AS INTEGER) AS position, d.issuer_id, i.issuer_alias,
       d.forecast_date, d.estimates[u.pos].value AS value
FROM estimates d JOIN issuers i ON i.issuer_id = d.issuer_id,
     (SELECT unnest(range(1, 10000)) AS pos) u
WHERE d.current = 1 AND d.account_id = 44 AND u.pos <= len(d.estimates)
"""

_NORMALIZE_CTE = f"""
fr AS ({FEED_RATINGS_SQL}),
newest AS (
  SELECT * FROM (
    SELECT fr.*, row_number() OVER (PARTITION BY issuer_id
             ORDER BY forecast_date DESC, estimate_id DESC, position ASC) AS rn FROM fr
  ) WHERE rn = 1
),
parsed AS (
  SELECT issuer_id, forecast_date, v,
         CASE WHEN regexp_matches(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(v AS DOUBLE) END AS d
  FROM (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM newest)
),
scored AS (
  SELECT issuer_id, forecast_date,
         CASE WHEN d IS NOT NULL THEN
                CASE WHEN floor(d) BETWEEN 1 AND 9 THEN CAST(18 - floor(d) AS INTEGER)
                     WHEN floor(d) BETWEEN 10 AND 29 THEN 8 END
              ELSE CASE v WHEN 'CCC+' THEN 17 WHEN 'B-' THEN 16 WHEN 'B' THEN 15
                          WHEN 'B+' THEN 14 WHEN 'BB-' THEN 13 WHEN 'BB' THEN 12
                          WHEN 'BB+' THEN 11 WHEN 'BBB-' THEN 10 WHEN 'BBB' THEN 9
                          WHEN 'BBB+' THEN 8 END END AS score
  FROM parsed
),
normalized AS (
  SELECT s.security_id, c.issuer_id, c.forecast_date, c.score, sc.notch
  FROM scored c JOIN securities s ON s.issuer_id = c.issuer_id AND substr(s.security_id, 9, 2) = 'FI'
  LEFT JOIN scale sc ON sc.score = c.score
  WHERE c.score IS NOT NULL
)
"""


NORMALIZE_RATINGS_SQL = f"WITH {RATING_SCALE_CTE}, {_NORMALIZE_CTE} SELECT * FROM normalized"

_RATING_CHANGES_CTE = _NORMALIZE_CTE + """,
stored AS (
  SELECT security_id, coalesce(CAST(trunc(grade_min) AS INTEGER), -1) AS old_score FROM (
    SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY date DESC, row_id DESC) AS rn
    FROM ratings WHERE source_id = 3) WHERE rn = 1
),
changed AS (
  SELECT n.security_id, n.issuer_id, n.forecast_date, n.score, n.notch, s.old_score,
         sc.notch AS old_notch
  FROM normalized n LEFT JOIN stored s ON s.security_id = n.security_id
  LEFT JOIN scale sc ON sc.score = s.old_score
  WHERE s.old_score IS NULL OR s.old_score <> n.score
)
"""

RATING_CHANGES_SQL = f"WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE} SELECT * FROM changed"

INTERNAL_RATING_LOAD_SQL = f"""
WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE}
SELECT security_id, issuer_id, 3 AS source_id, 30 AS country_id,
       CAST(score AS DOUBLE) AS grade_min, CAST(NULL AS DOUBLE) AS grade_avg,
       CAST(NULL AS DOUBLE) AS grade_max, CAST(NULL AS INTEGER) AS outlook_id,
       forecast_date AS date, old_score AS old_grade, notch AS rating_new, old_notch AS rating_old
FROM changed
"""

RATING_LOAD_SQL = f"""
WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE}
SELECT security_id, 3 AS source_id, 30 AS country_id, CAST(score AS DOUBLE) AS grade_min,
       CAST(NULL AS DOUBLE) AS grade_avg, CAST(NULL AS DOUBLE) AS grade_max,
       CAST(NULL AS INTEGER) AS outlook_id, forecast_date AS date
FROM changed
"""

_TARGET_CHANGES_CTE = f"""
ft AS ({FEED_TARGETS_SQL}),
lt AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY security_id ORDER BY date DESC, row_id DESC) AS rn
    FROM targets t WHERE recommendation_id IN (-1, 0, 1)) WHERE rn = 1
),
old AS (
  SELECT * FROM (
    SELECT lt.security_id AS old_security_id, lt.target_price AS old_target_price,
           lt.recommendation_id AS old_recommendation_id, lt.date AS old_date, s.issuer_id,
           row_number() OVER (PARTITION BY s.issuer_id ORDER BY lt.date DESC, lt.row_id DESC) AS rn2
    FROM lt JOIN securities s ON s.security_id = lt.security_id) WHERE rn2 = 1
),
tc AS (
  SELECT f.issuer_id, f.issuer_alias, f.forecast_date,
         CASE WHEN o.old_security_id IS NULL THEN 'new'
              WHEN abs(f.target_price - o.old_target_price) / f.target_price > 0.001 THEN 'changed'
         END AS change_type,
         f.target_price,
         CASE WHEN f.recommendation IN (-1, 0, 1) THEN CAST(f.recommendation AS INTEGER) END
           AS recommendation_code,
         o.old_security_id, o.old_target_price, o.old_recommendation_id, o.old_date
  FROM ft f LEFT JOIN old o ON o.issuer_id = f.issuer_id
  WHERE f.target_price > 0
),
target_changes AS (
  SELECT tc.*, CASE recommendation_code WHEN -1 THEN 'sell' WHEN 0 THEN 'hold'
                                        WHEN 1 THEN 'buy' END AS recommendation
  FROM tc WHERE change_type IS NOT NULL
),
target_rows AS (
  SELECT old_security_id AS security_id, issuer_id, issuer_alias, change_type,
         recommendation_code AS recommendation_id, target_price, forecast_date AS date,
         old_target_price, old_recommendation_id, old_date
  FROM target_changes
  WHERE change_type = 'changed' AND target_price IS NOT NULL
    AND recommendation_code IS NOT NULL AND forecast_date IS NOT NULL
  UNION ALL
  SELECT s.security_id, c.issuer_id, c.issuer_alias, c.change_type, c.recommendation_code,
         c.target_price, c.forecast_date, c.old_target_price, c.old_recommendation_id, c.old_date
  FROM target_changes c JOIN securities s
    ON s.issuer_id = c.issuer_id AND substr(s.security_id, 9, 2) = 'EQ'
  WHERE c.change_type = 'new'
)
"""

TARGET_CHANGES_SQL = f"""WITH {_TARGET_CHANGES_CTE}
SELECT issuer_id, issuer_alias, forecast_date, change_type, target_price, recommendation_code,
       recommendation, old_security_id, old_target_price, old_recommendation_id, old_date
FROM target_changes"""

TARGET_LOAD_SQL = f"""WITH {_TARGET_CHANGES_CTE}
SELECT security_id, recommendation_id, target_price, date, change_type FROM target_rows"""

# The load compares with the newest stored row, whether or not it has a recommendation.
_ALL_TARGETS_CTE = _TARGET_CHANGES_CTE.replace("FROM targets t WHERE recommendation_id IN (-1, 0, 1)", "FROM targets t")

TARGET_PRICE_LOAD_SQL = f"""WITH {_ALL_TARGETS_CTE}
SELECT security_id, issuer_id, change_type, target_price, recommendation_id, date,
       old_target_price FROM target_rows"""

CHECK_PENDING_TARGETS_SQL = f"""WITH {REVIEW_SQL}, {_TARGET_CHANGES_CTE}
SELECT (SELECT count(*) FROM target_rows) AS pending,
       (SELECT count(*) FROM targets t, review r WHERE t.date = r.end_date) AS loaded_today,
       (SELECT count(*) FROM target_rows) = 0 AS passed"""

_VENDOR_CTE = """
universe AS (
  SELECT security_id, local_id FROM securities
  WHERE local_id IS NOT NULL
    AND (security_id LIKE '%MX%'
         OR (NOT starts_with(security_id, 'MX') AND regexp_matches(local_id, '^9[1345]_')))
),
q AS (SELECT v.* FROM vendor_quotes v, review r WHERE v.date BETWEEN r.start_date AND r.end_date),
newest AS (
  SELECT q.local_id, q.date, q.type_code, max(q.dirty_price) AS dirty, max(q.clean_price) AS clean
  FROM q JOIN (SELECT local_id, date, type_code, max(file_date) AS f FROM q GROUP BY 1, 2, 3) m
    ON m.local_id = q.local_id AND m.date = q.date AND m.type_code = q.type_code AND m.f = q.file_date
  GROUP BY 1, 2, 3
),
kinds AS (
  SELECT local_id, date, 1 AS price_type_id, clean AS price FROM newest
  WHERE type_code IN ('S','M','LD','IQ','IM','BI','IS','91','93','94','95','LF','LG')
  UNION ALL
  SELECT local_id, date, 2, dirty FROM newest
  WHERE type_code IN ('S','M','LD','IQ','IM','BI','IS','91','93','94','95','LF','LG')
  UNION ALL
  SELECT local_id, date, 6, dirty FROM newest WHERE type_code IN ('CF', '1')
),
vendor_prices AS (
  SELECT u.security_id, k.date, 10 AS source_id, k.price_type_id, max(k.price) AS price
  FROM kinds k JOIN universe u ON u.local_id = k.local_id WHERE k.price IS NOT NULL
  GROUP BY u.security_id, k.date, k.price_type_id
)
"""

VENDOR_UNIVERSE_SQL = f"WITH {REVIEW_SQL}, {_VENDOR_CTE} SELECT * FROM universe"
VENDOR_PRICES_SQL = f"WITH {REVIEW_SQL}, {_VENDOR_CTE} SELECT * FROM vendor_prices"
MISSING_PRICES_SQL = f"""WITH {REVIEW_SQL}, {_VENDOR_CTE}
SELECT v.* FROM vendor_prices v WHERE NOT EXISTS (
  SELECT 1 FROM prices p WHERE p.security_id = v.security_id AND p.date = v.date
    AND p.source_id = v.source_id AND p.price_type_id = v.price_type_id)"""
VENDOR_PRICE_LOAD_SQL = MISSING_PRICES_SQL

# The largest price that the newest file up to each file date gave, in runs of equal ones.
PRICE_VERSIONS_SQL = f"""WITH {REVIEW_SQL}, {_VENDOR_CTE},
sent AS (
  SELECT u.security_id, v.local_id, v.date, v.type_code, v.file_date, k.price_type_id,
         max(CASE WHEN k.price_type_id = 1 THEN clean_price ELSE dirty_price END) AS price
  FROM vendor_quotes v JOIN universe u ON u.local_id = v.local_id
  JOIN (VALUES (1, false), (2, false), (6, true)) k(price_type_id, equity)
    ON CASE WHEN v.type_code IN ('CF', '1') THEN k.equity
            WHEN v.type_code IN ('S','M','LD','IQ','IM','BI','IS','91','93','94','95','LF','LG') THEN NOT k.equity END
  GROUP BY ALL
),
files AS (SELECT DISTINCT security_id, date, price_type_id, file_date AS day FROM sent),
latest AS (
  SELECT f.*, s.price, row_number() OVER (
           PARTITION BY f.security_id, f.date, f.price_type_id, f.day, s.local_id, s.type_code
           ORDER BY s.file_date DESC) AS age
  FROM files f JOIN sent s USING (security_id, date, price_type_id) WHERE s.file_date <= f.day
),
known AS (
  SELECT security_id, date, price_type_id, day, max(price) AS price FROM latest WHERE age = 1 GROUP BY ALL
),
changed AS (
  SELECT * FROM known
  WINDOW w AS (PARTITION BY security_id, date, price_type_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
),
spans AS (
  SELECT security_id, date, price_type_id, price, day AS known_from,
         CAST(lead(day) OVER (PARTITION BY security_id, date, price_type_id ORDER BY day) - 1 AS DATE) AS known_to
  FROM changed
)
SELECT * FROM spans WHERE price IS NOT NULL"""

VENDOR_REJECTS_SQL = f"""WITH {REVIEW_SQL}, {_VENDOR_CTE},
dq AS (SELECT DISTINCT local_id, date, type_code, file_date, dirty_price, clean_price FROM q),
r AS (
  SELECT dq.*,
    CASE WHEN dq.local_id NOT IN (SELECT local_id FROM universe) THEN 'unknown_local_id'
         WHEN type_code NOT IN ('S','M','LD','IQ','IM','BI','IS','91','93','94','95','LF','LG','CF','1')
           THEN 'unknown_code'
         WHEN dirty_price IS NULL OR (type_code NOT IN ('CF', '1') AND clean_price IS NULL)
           THEN 'null_price'
         WHEN dirty_price <= 0 OR (type_code NOT IN ('CF', '1') AND clean_price <= 0)
           THEN 'non_positive_price'
    END AS reason
  FROM dq
)
SELECT * FROM r WHERE reason IS NOT NULL"""

_ESG_FORMS_CTE = """
newest_form AS (
  SELECT subject_id AS issuer_id, date, score AS original_score FROM deliveries
  WHERE kind = 'esg_form' AND len(data) > 0
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY date DESC, score DESC NULLS LAST) = 1
)"""

FEED_GSCORES_SQL = f"WITH {_ESG_FORMS_CTE} SELECT * FROM newest_form"

GSCORE_FEED_CHANGES_SQL = f"""WITH {_ESG_FORMS_CTE}, latest AS ({LATEST_GSCORES_SQL})
SELECT f.issuer_id, l.issuer_name, f.original_score / 100 AS g_score, f.date,
       l.g_score AS old_g_score, l.date AS old_date
FROM newest_form f JOIN latest l ON l.issuer_id = f.issuer_id
WHERE f.original_score IS NOT NULL
  AND (l.g_score IS NULL OR (f.date > l.date AND f.issuer_id IN (SELECT issuer_id FROM securities)))"""

GSCORE_FILE_CHANGES_SQL = f"""WITH latest AS ({LATEST_GSCORES_SQL}),
upload AS (
  SELECT DISTINCT subject_id AS issuer_id, score / 100 AS g_score, date FROM deliveries
  WHERE kind = 'gscore_upload'
    AND file_date = (SELECT max(file_date) FROM deliveries WHERE kind = 'gscore_upload')
)
SELECT u.issuer_id, l.issuer_name, u.g_score, u.date, l.g_score AS old_g_score, l.date AS old_date
FROM upload u JOIN latest l ON l.issuer_id = u.issuer_id
WHERE u.g_score IS NOT NULL AND (l.g_score IS NULL OR abs(u.g_score - l.g_score) > 0.005)"""


def _numbered_load(changes_sql: str) -> str:
    """The change set without rows stored already, numbered above the stored ids in the
    order of its columns (ascending, nulls first)."""
    cols = ["issuer_id", "issuer_name", "g_score", "date", "old_g_score", "old_date"]
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return f"""WITH ch AS ({changes_sql}),
fresh AS (
  SELECT * FROM ch c WHERE NOT EXISTS (
    SELECT 1 FROM gscores g WHERE g.issuer_id IS NOT DISTINCT FROM c.issuer_id
      AND g.g_score IS NOT DISTINCT FROM c.g_score AND g.date IS NOT DISTINCT FROM c.date)
)
SELECT CAST((SELECT coalesce(max(row_id), 0) FROM gscores)
            + row_number() OVER (ORDER BY {order}) AS BIGINT) AS row_id, {", ".join(cols)}
FROM fresh"""


GSCORE_FEED_LOAD_SQL = _numbered_load(GSCORE_FEED_CHANGES_SQL)
GSCORE_FILE_LOAD_SQL = _numbered_load(GSCORE_FILE_CHANGES_SQL)

VOLUME_LOAD_SQL = """
SELECT subject_id AS security_id, date, 1 AS source_id, 7 AS price_type_id, max(volume_usd) AS price
FROM deliveries d
WHERE kind IN ('equity_volume', 'bond_volume') AND volume_usd IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM prices p WHERE p.security_id = d.subject_id AND p.date = d.date
    AND p.source_id = 1 AND p.price_type_id = 7)
GROUP BY subject_id, date"""
