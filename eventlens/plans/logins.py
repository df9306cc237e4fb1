"""Login analytics and sequence patterns over ``login_events``.

Per user, rows are ordered by (``event_time``, ``seq``).  Event types are
compared exactly: ``'fail'`` and ``'success'``; spellings such as
``'FAIL'`` or ``' fail'`` are other types.  Every row may start a match
and all overlapping matches are reported.  Pattern rows carry the user,
the matched seqs in order and the first and last event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.running import Running, bucket_width, keyed_running
from eventlens.operators.sequences import lookup, number_rows, pairs_within, runs_from_pairs, with_previous
from eventlens.sources import read_table

KEY = ["user_id"]
ORDER = ["event_time", "seq"]
FLAGGED_IP = "203.0.113.66"


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def is_fail() -> Column:
    return F.col("event_type") == F.lit("fail")


def is_success() -> Column:
    return F.col("event_type") == F.lit("success")


def from_flagged_ip() -> Column:
    return F.coalesce(F.col("ip") == F.lit(FLAGGED_IP), F.lit(False))


def _match(user: str, seqs: Column, first: str, last: str) -> list[Column]:
    return [F.col(user).alias("user_id"), seqs.alias("seqs"), F.col(first).alias("first_time"), F.col(last).alias("last_time")]


def _numbered(logins: DataFrame, **counters: Column) -> DataFrame:
    base = logins.select("seq", "user_id", "ip", "event_type", "event_time").withColumns(
        {"is_a": is_fail(), "is_s": is_success(), "is_b": from_flagged_ip()}
    )
    return number_rows(base, KEY, ORDER, {"rn": F.lit(True), **counters})


# --- single-row patterns ---------------------------------------------------

def pattern_single_from(logins: DataFrame) -> DataFrame:
    """Every failed login is a match."""
    f = logins.where(is_fail())
    return f.select(*_match("user_id", F.array("seq"), "event_time", "event_time"))


def pattern_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-stage pattern: failed logins."""
    return pattern_single_from(_logins(spark, data_dir))


PATTERN_SINGLE_SQL = """
SELECT user_id, [seq] AS seqs, event_time AS first_time, event_time AS last_time FROM login_events WHERE event_type = 'fail'
"""


def pattern_conditions_from(logins: DataFrame) -> DataFrame:
    """``where(a).where(b).or(c)``: (fail AND flagged address) OR unknown address."""
    cond = (is_fail() & from_flagged_ip()) | F.col("ip").isNull()
    return logins.where(cond).select(*_match("user_id", F.array("seq"), "event_time", "event_time"))


def pattern_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-stage pattern with combined conditions."""
    return pattern_conditions_from(_logins(spark, data_dir))


PATTERN_CONDITIONS_SQL = """
SELECT user_id, [seq] AS seqs, event_time AS first_time, event_time AS last_time FROM login_events
WHERE (event_type = 'fail' AND coalesce(ip = '203.0.113.66', false)) OR ip IS NULL
"""


# --- loops over failures ---------------------------------------------------

def _failures_with_previous(logins: DataFrame, n: int) -> DataFrame:
    failures = logins.where(is_fail()).select("seq", "user_id", "event_time", "ip")
    return with_previous(failures, KEY, ORDER, F.struct("seq", "event_time"), n)


def _runs_up_to(rows: DataFrame, earlier: str, last: Column, low: int, high: int) -> DataFrame:
    """One row for each run of ``low`` to ``high`` rows that ends with ``last``.

    ``earlier`` holds the rows before the last one, nearest first.  Adds the
    run's length ``k`` and its rows in order, ``run``.
    """
    longest = F.least(F.lit(high), F.size(earlier) + 1)
    runs = rows.where(longest >= low).withColumn("k", F.explode(F.sequence(F.lit(low), longest)))
    return runs.withColumn("run", F.concat(F.reverse(F.slice(earlier, F.lit(1), F.col("k") - 1)), F.array(last)))


def pattern_times_from(logins: DataFrame, n: int = 2) -> DataFrame:
    """``times(n)``: n successive failures of a user, other rows in between allowed."""
    return pattern_times_range_from(logins, n, n)


def pattern_times_range_from(logins: DataFrame, low: int = 1, high: int = 3) -> DataFrame:
    """``times(low, high)``: every run of low..high successive failures, each length reported."""
    failures = _failures_with_previous(logins, high - 1) if high > 1 else logins.where(is_fail()).withColumn("previous", F.array())
    runs = _runs_up_to(failures, "previous", F.struct("seq", "event_time"), low, high)
    return runs.select("user_id", F.col("run.seq").alias("seqs"), F.col("run")[0]["event_time"].alias("first_time"), F.col("event_time").alias("last_time"))


def pattern_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two failed logins in a row for a user, other logins allowed in between."""
    return pattern_times_from(_logins(spark, data_dir))


def pattern_times_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to three failed logins in a row, every length reported."""
    return pattern_times_range_from(_logins(spark, data_dir))


_FAIL_NUMBERED = """
WITH f AS (SELECT user_id, seq, event_time, lead(seq) OVER w AS s2, lead(event_time) OVER w AS t2,
                  lead(seq, 2) OVER w AS s3, lead(event_time, 2) OVER w AS t3
           FROM login_events WHERE event_type = 'fail' WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
"""

PATTERN_TIMES_SQL = _FAIL_NUMBERED + "SELECT user_id, [seq, s2] AS seqs, event_time AS first_time, t2 AS last_time FROM f WHERE s2 IS NOT NULL"

PATTERN_TIMES_RANGE_SQL = _FAIL_NUMBERED + """
SELECT user_id, [seq] AS seqs, event_time AS first_time, event_time AS last_time FROM f
UNION ALL SELECT user_id, [seq, s2], event_time, t2 FROM f WHERE s2 IS NOT NULL
UNION ALL SELECT user_id, [seq, s2, s3], event_time, t3 FROM f WHERE s3 IS NOT NULL
"""


def _runs_within(logins: DataFrame, gap: int, members: Column, stop: Column | None) -> DataFrame:
    """Runs that start at a failure and continue over later ``members`` rows within ``gap``."""
    starts = logins.where(is_fail()).select("seq", "user_id", "event_time")
    later = logins.where(members).select("seq", "user_id", "event_time", "event_type")
    pairs = pairs_within(starts, later, KEY, "event_time", "seq", gap)
    return runs_from_pairs(pairs, "a_seq", "b_event_time", "b_seq", stop)


def pattern_times_or_more_from(logins: DataFrame, gap: int = 60) -> DataFrame:
    """``timesOrMore(2).within(gap)``: every run of two or more successive failures within the gap."""
    runs = _runs_within(logins, gap, is_fail(), None)
    return runs.select(*_match("a_user_id", F.col("run_seqs"), "a_event_time", "b_event_time"))


def pattern_times_or_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or more failed logins in a row within one minute, every run reported."""
    return pattern_times_or_more_from(_logins(spark, data_dir))


def pattern_until_from(logins: DataFrame, gap: int = 60) -> DataFrame:
    """``timesOrMore(2).until(success).within(gap)``: a success ends the loop and is left out."""
    runs = _runs_within(logins, gap, is_fail() | is_success(), F.col("b_event_type") == F.lit("success"))
    return runs.select(*_match("a_user_id", F.col("run_seqs"), "a_event_time", "b_event_time"))


def pattern_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or more failed logins in a row, ended by any success, within one minute."""
    return pattern_until_from(_logins(spark, data_dir))


_FAIL_RUNS = """
WITH f AS (SELECT user_id, seq, event_time, event_type,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn,
                  sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS stops
           FROM login_events WHERE event_type IN ({types})),
a AS (SELECT * FROM f WHERE event_type = 'fail')
SELECT x.user_id, (SELECT list(c.seq ORDER BY c.rn) FROM a c WHERE c.user_id = x.user_id AND c.rn BETWEEN x.rn AND y.rn) AS seqs,
       x.event_time AS first_time, y.event_time AS last_time
FROM a x JOIN a y ON x.user_id = y.user_id AND y.rn > x.rn AND y.event_time - x.event_time < {gap} {extra}
"""

PATTERN_TIMES_OR_MORE_SQL = _FAIL_RUNS.format(types="'fail'", gap=60, extra="")
PATTERN_UNTIL_SQL = _FAIL_RUNS.format(types="'fail', 'success'", gap=60, extra="AND x.stops = y.stops")


def pattern_combinations_from(logins: DataFrame, gap: int = 60) -> DataFrame:
    """``times(2).allowCombinations().within(gap)``: every ordered pair of failures within the gap."""
    f = logins.where(is_fail()).select("seq", "user_id", "event_time")
    pairs = pairs_within(f, f, KEY, "event_time", "seq", gap)
    return pairs.select(*_match("a_user_id", F.array("a_seq", "b_seq"), "a_event_time", "b_event_time"))


def pattern_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of failed logins of a user within one minute."""
    return pattern_combinations_from(_logins(spark, data_dir))


PATTERN_COMBINATIONS_SQL = """
WITH a AS (SELECT user_id, seq, event_time FROM login_events WHERE event_type = 'fail')
SELECT x.user_id, [x.seq, y.seq] AS seqs, x.event_time AS first_time, y.event_time AS last_time
FROM a x JOIN a y ON x.user_id = y.user_id AND (y.event_time > x.event_time OR (y.event_time = x.event_time AND y.seq > x.seq))
 AND y.event_time - x.event_time < 60
"""


def pattern_followed_by_any_from(logins: DataFrame, gap: int = 60) -> DataFrame:
    """``A.followedByAny(B).within(gap)``: each failure with every later success within the gap."""
    f = logins.where(is_fail()).select("seq", "user_id", "event_time")
    s = logins.where(is_success()).select("seq", "user_id", "event_time")
    pairs = pairs_within(f, s, KEY, "event_time", "seq", gap)
    return pairs.select(*_match("a_user_id", F.array("a_seq", "b_seq"), "a_event_time", "b_event_time"))


def pattern_followed_by_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed login with every later success of the user within one minute."""
    return pattern_followed_by_any_from(_logins(spark, data_dir))


PATTERN_FOLLOWED_BY_ANY_SQL = """
WITH a AS (SELECT user_id, seq, event_time FROM login_events WHERE event_type = 'fail'),
b AS (SELECT user_id, seq, event_time FROM login_events WHERE event_type = 'success')
SELECT x.user_id, [x.seq, y.seq] AS seqs, x.event_time AS first_time, y.event_time AS last_time
FROM a x JOIN b y ON x.user_id = y.user_id AND (y.event_time > x.event_time OR (y.event_time = x.event_time AND y.seq > x.seq))
 AND y.event_time - x.event_time < 60
"""


# --- strict and relaxed contiguity -----------------------------------------

def _right_after_failure(logins: DataFrame) -> DataFrame:
    """Rows whose previous row of the user (any type) is a failure, given as ``before``."""
    rows = logins.select("seq", "user_id", "event_time", "event_type")
    placed = with_previous(rows, KEY, ORDER, F.struct("seq", "event_time", "event_type"))
    return placed.withColumn("before", F.get("previous", F.lit(0))).where(F.col("before.event_type") == "fail")


def pattern_next_from(logins: DataFrame, within: int | None = None) -> DataFrame:
    """``A.next(B)``: a failure whose very next row of the user is a success (optionally within a bound)."""
    rows = _right_after_failure(logins).where(is_success())
    if within is not None:
        rows = rows.where(F.col("event_time") - F.col("before.event_time") < within)
    return rows.select(*_match("user_id", F.array("before.seq", "seq"), "before.event_time", "event_time"))


def pattern_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """A failed login immediately followed by a success."""
    return pattern_next_from(_logins(spark, data_dir))


def pattern_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """A failed login immediately followed by a success less than two seconds later."""
    return pattern_next_from(_logins(spark, data_dir), within=2)


def pattern_consecutive_from(logins: DataFrame) -> DataFrame:
    """``times(2).consecutive()``: two adjacent rows of a user that are both failures."""
    rows = _right_after_failure(logins).where(is_fail())
    return rows.select(*_match("user_id", F.array("before.seq", "seq"), "before.event_time", "event_time"))


def pattern_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two failed logins with no other login of the user between them."""
    return pattern_consecutive_from(_logins(spark, data_dir))


_ALL_NEXT = """
WITH r AS (SELECT user_id, seq, event_time, event_type, ip,
                  lead(seq) OVER w AS n_seq, lead(event_time) OVER w AS n_time, lead(event_type) OVER w AS n_type
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
"""

PATTERN_NEXT_SQL = _ALL_NEXT + """
SELECT user_id, [seq, n_seq] AS seqs, event_time AS first_time, n_time AS last_time FROM r
WHERE event_type = 'fail' AND n_type = 'success'
"""
PATTERN_WITHIN_SQL = PATTERN_NEXT_SQL + " AND n_time - event_time < 2"
PATTERN_CONSECUTIVE_SQL = _ALL_NEXT + """
SELECT user_id, [seq, n_seq] AS seqs, event_time AS first_time, n_time AS last_time FROM r
WHERE event_type = 'fail' AND n_type = 'fail'
"""


def pattern_followed_by_from(logins: DataFrame) -> DataFrame:
    """``A.followedBy(B)``: each failure with the first later success; several may share it.

    With ``cs`` the running count of successes, the first success after a
    failure is the success numbered ``cs + 1``: an equi-join, no scan.
    """
    rows = _numbered(logins, cs=is_success())
    succ = rows.where("is_s").select("user_id", "cs", "seq", "event_time")
    f = rows.where("is_a").withColumn("want", F.col("cs") + 1)
    m = lookup(f, KEY, "want", succ, "cs", "s_").where(F.col("s_seq").isNotNull())
    return m.select(*_match("user_id", F.array("seq", "s_seq"), "event_time", "s_event_time"))


def pattern_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed login with the first later success of the user."""
    return pattern_followed_by_from(_logins(spark, data_dir))


PATTERN_FOLLOWED_BY_SQL = """
WITH r AS (SELECT user_id, seq, event_time, event_type,
  first_value(CASE WHEN event_type = 'success' THEN seq END IGNORE NULLS) OVER w AS s_seq,
  first_value(CASE WHEN event_type = 'success' THEN event_time END IGNORE NULLS) OVER w AS s_time
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT user_id, [seq, s_seq] AS seqs, event_time AS first_time, s_time AS last_time FROM r
WHERE event_type = 'fail' AND s_seq IS NOT NULL
"""


def _loops_then_flagged(logins: DataFrame, low: int, high: int) -> DataFrame:
    """Logins from the flagged address right after a failure, with each run of low..high failures that ends there.

    The loop skips other rows between its failures; the login after it is
    strict.  Adds ``run`` and its length ``k``.
    """
    failures = _failures_with_previous(logins, high - 1).withColumns({"failed": F.lit(True), "earlier": F.col("previous")}).drop("previous")
    others = logins.where(~F.coalesce(is_fail(), F.lit(False))).select("seq", "user_id", "event_time", "ip", F.lit(False).alias("failed"))
    rows = with_previous(failures.unionByName(others, allowMissingColumns=True), KEY, ORDER, F.struct("seq", "event_time", "failed", "earlier"))
    flagged = rows.where(from_flagged_ip()).withColumn("before", F.get("previous", F.lit(0))).where("before.failed")
    return _runs_up_to(flagged, "before.earlier", F.struct("before.seq", "before.event_time"), low, high)


def _loop_match(runs: DataFrame) -> DataFrame:
    return runs.select(
        "user_id", F.col("run.seq").alias("loop_seqs"), F.col("seq").alias("next_seq"),
        F.col("run")[0]["event_time"].alias("first_time"), F.col("event_time").alias("last_time"),
    )


def pattern_greedy_from(logins: DataFrame, low: int = 2, high: int = 3) -> DataFrame:
    """``A.times(2, 3).greedy().next(B)``: a row fitting both stages stays in the loop while it has room."""
    return _loop_match(_loops_then_flagged(logins, low, high).where((F.col("k") == high) | ~F.col("failed")))


def pattern_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or three failed logins then, immediately, a login from the flagged address (greedy loop)."""
    return pattern_greedy_from(_logins(spark, data_dir))


def pattern_optional_from(logins: DataFrame) -> DataFrame:
    """``A.times(2, 3).optional().next(B)``: as the loop form without the greedy rule, plus every B alone."""
    looped = _loop_match(_loops_then_flagged(logins, 2, 3))
    alone = logins.where(from_flagged_ip()).select(
        "user_id", F.array().cast("array<bigint>").alias("loop_seqs"), F.col("seq").alias("next_seq"),
        F.col("event_time").alias("first_time"), F.col("event_time").alias("last_time"),
    )
    return looped.unionByName(alone)


def pattern_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional loop of two or three failures before a login from the flagged address."""
    return pattern_optional_from(_logins(spark, data_dir))


_LOOPS = """
WITH r AS (SELECT user_id, seq, event_time, event_type = 'fail' AS is_a, coalesce(ip = '203.0.113.66', false) AS is_b,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn FROM login_events),
a AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rn) AS ra FROM r WHERE is_a),
l AS (SELECT x.user_id, [x.seq, y.seq] AS loop_seqs, x.event_time AS first_time, y.rn AS last_rn, 2 AS k
      FROM a x JOIN a y ON y.user_id = x.user_id AND y.ra = x.ra + 1
      UNION ALL
      SELECT x.user_id, [x.seq, y.seq, z.seq], x.event_time, z.rn, 3
      FROM a x JOIN a y ON y.user_id = x.user_id AND y.ra = x.ra + 1 JOIN a z ON z.user_id = x.user_id AND z.ra = x.ra + 2),
m AS (SELECT l.*, n.seq AS next_seq, n.event_time AS last_time, n.is_a AS n_is_a
      FROM l JOIN r n ON n.user_id = l.user_id AND n.rn = l.last_rn + 1 WHERE n.is_b)
"""

PATTERN_GREEDY_SQL = _LOOPS + """
SELECT user_id, loop_seqs, next_seq, first_time, last_time FROM m WHERE NOT (k = 2 AND n_is_a)
"""
PATTERN_OPTIONAL_SQL = _LOOPS + """
SELECT user_id, loop_seqs, next_seq, first_time, last_time FROM m
UNION ALL
SELECT user_id, []::BIGINT[] AS loop_seqs, seq AS next_seq, event_time AS first_time, event_time AS last_time FROM r WHERE is_b
"""


def pattern_group_from(logins: DataFrame) -> DataFrame:
    """``begin(A.next(B)).times(2)``: (failure, next-row success) twice, gaps allowed between repeats.

    The second repeat starts at the first failure after the first success.
    Of a user's rows only failures and the successes right after one matter:
    a match is a failure, success, failure and success in a row among these.
    """
    entered = _right_after_failure(logins).where(is_success()).select("seq", "user_id", "event_time", F.lit(False).alias("failed"))
    failures = logins.where(is_fail()).select("seq", "user_id", "event_time", F.lit(True).alias("failed"))
    rows = with_previous(failures.unionByName(entered), KEY, ORDER, F.struct("seq", "event_time", "failed"), 3)
    # An entry always follows its failure, so only the row before that failure decides.
    again = rows.where(~F.col("failed") & (F.size("previous") == 3)).withColumn("first", F.col("previous")[2]).where(~F.col("previous")[1]["failed"])
    return again.select(*_match("user_id", F.concat(F.reverse("previous.seq"), F.array("seq")), "first.event_time", "event_time"))


def pattern_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """A failed login directly followed by a success, twice."""
    return pattern_group_from(_logins(spark, data_dir))


PATTERN_GROUP_SQL = """
WITH r AS (SELECT user_id, seq, event_time, event_type,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn FROM login_events),
p AS (SELECT a.user_id, a.rn, a.seq AS a_seq, b.seq AS b_seq, a.event_time AS a_time, b.event_time AS b_time
      FROM r a JOIN r b ON b.user_id = a.user_id AND b.rn = a.rn + 1 WHERE a.event_type = 'fail' AND b.event_type = 'success'),
a2 AS (SELECT p.*, (SELECT min(rn) FROM r x WHERE x.user_id = p.user_id AND x.rn > p.rn + 1 AND x.event_type = 'fail') AS a2_rn FROM p)
SELECT a2.user_id, [a2.a_seq, a2.b_seq, q.a_seq, q.b_seq] AS seqs, a2.a_time AS first_time, q.b_time AS last_time
FROM a2 JOIN p q ON q.user_id = a2.user_id AND q.rn = a2.a2_rn
"""


# --- failure bursts ----------------------------------------------------------

def login_failure_bursts_from(logins: DataFrame, gap: int = 2, consecutive: bool = False) -> DataFrame:
    """Runs of two or more failed logins of a user spanning less than ``gap`` seconds.

    Other rows between failures are ignored, or, with ``consecutive``,
    break the run.  All overlapping runs are reported.
    """
    if consecutive:
        runs = _runs_within(logins, gap, F.lit(True), F.col("b_event_type") != F.lit("fail"))
    else:
        runs = _runs_within(logins, gap, is_fail(), None)
    return runs.select(
        F.col("a_user_id").alias("user_id"), F.col("a_seq").alias("start_seq"), F.col("b_seq").alias("end_seq"),
        F.col("k").alias("fail_count"), F.col("a_event_time").alias("start_time"), F.col("b_event_time").alias("end_time"),
    )


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or more failed logins by one user within two seconds."""
    return login_failure_bursts_from(_logins(spark, data_dir))


def login_failure_bursts_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure bursts with no other login of the user between the failures."""
    return login_failure_bursts_from(_logins(spark, data_dir), consecutive=True)


LOGIN_FAILURE_BURSTS_SQL = """
WITH a AS (SELECT user_id, seq, event_time, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
           FROM login_events WHERE event_type = 'fail')
SELECT x.user_id, x.seq AS start_seq, y.seq AS end_seq, CAST(y.rn - x.rn + 1 AS INTEGER) AS fail_count,
       x.event_time AS start_time, y.event_time AS end_time
FROM a x JOIN a y ON x.user_id = y.user_id AND y.rn > x.rn AND y.event_time - x.event_time < 2
"""

LOGIN_FAILURE_BURSTS_CONSECUTIVE_SQL = """
WITH r AS (SELECT user_id, seq, event_time, event_type,
                  row_number() OVER w AS rn,
                  sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS others
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
a AS (SELECT * FROM r WHERE event_type = 'fail')
SELECT x.user_id, x.seq AS start_seq, y.seq AS end_seq, CAST(y.rn - x.rn + 1 AS INTEGER) AS fail_count,
       x.event_time AS start_time, y.event_time AS end_time
FROM a x JOIN a y ON x.user_id = y.user_id AND y.rn > x.rn AND x.others = y.others AND y.event_time - x.event_time < 2
"""


# --- addresses that try many accounts ---------------------------------------

def account_takeovers_from(logins: DataFrame, window: int = 86_400, least_accounts: int = 3, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Successful logins from an address that failed to enter ``least_accounts`` other accounts within ``window`` seconds.

    A failure makes its account count as tried from then on until the window
    has passed; where an earlier failure still covers that time, only the
    end moves.  The accounts tried at any moment are the running sum of
    these changes per address, so no login is ever compared with the
    failures before it, and a shared address is spread over time buckets.
    Rows without an address take no part.
    """
    known = logins.where(F.col("ip") != "")
    failures = known.where(is_fail()).select("ip", "user_id", "event_time").distinct().withColumn("entered", F.lit(0))
    entries = known.where(is_success()).select("ip", "user_id", "event_time", F.lit(1).alias("entered"), "seq")
    bounds = bucket_width(known, "event_time", rows_per_bucket)
    last_failure = Running("failed", "max", F.when(F.col("entered") == 0, F.col("event_time")), inclusive=False)
    line = keyed_running(
        failures.unionByName(entries, allowMissingColumns=True), ["ip", "user_id"], ["event_time", "entered", "seq"], [last_failure], bounds=bounds
    )
    tried = F.coalesce(F.col("failed") >= F.col("event_time") - window, F.lit(False))

    def change(at: Column, accounts: int) -> Column:
        return F.struct(at.alias("at"), F.lit(accounts).cast("long").alias("change"))

    begin = F.when(tried, F.col("failed") + window + 1).otherwise(F.col("event_time"))
    changes = F.when(F.col("entered") == 0, F.array(change(begin, 1), change(F.col("event_time") + window + 1, -1))).otherwise(
        F.array(change(F.col("event_time"), 0))
    )
    moments = line.select("ip", "user_id", "entered", "seq", tried.cast("long").alias("own"), F.inline(changes))
    swept = keyed_running(moments, ["ip"], ["at", "entered", "seq"], [Running("accounts", "sum", F.col("change"))], bounds=bounds)
    found = swept.where(F.col("entered") == 1).withColumn("accounts_tried", F.col("accounts") - F.col("own"))
    return found.where(F.col("accounts_tried") >= least_accounts).select("seq", "user_id", "ip", F.col("at").alias("event_time"), "accounts_tried")


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins from an address that has just failed to enter three or more other accounts."""
    return account_takeovers_from(_logins(spark, data_dir))


ACCOUNT_TAKEOVERS_SQL = """
SELECT s.seq, s.user_id, s.ip, s.event_time, count(DISTINCT f.user_id) AS accounts_tried
FROM login_events s JOIN login_events f
  ON f.ip = s.ip AND f.user_id <> s.user_id AND f.event_time BETWEEN s.event_time - 86400 AND s.event_time
WHERE s.event_type = 'success' AND f.event_type = 'fail' AND s.ip <> ''
GROUP BY ALL HAVING count(DISTINCT f.user_id) >= 3
"""
