"""Loyalty programme analyses over the event log, members and offer catalogue.

Inputs follow ``storelens.sources.schemas``: ``events`` (customer_id, event,
value, time), ``customers`` (customer_id, became_member_on, gender, age,
income) and ``offers`` (offers_id, offer_type, difficulty, reward, duration,
channels).

Preparation builds the enriched event table of 13 columns:

* the payload is parsed once (see ``storelens.functions.payload``);
* events join members on ``customer_id`` (unknown members dropped) and the
  catalogue on the parsed offer id (unknown offers kept, offer columns null);
* ``clean_events`` also turns a null gender into ``'Unknown'`` and age 118 into
  null, and keeps each distinct row once.

Repeats are removed on the parsed event columns (time, event, customer_id,
offer_id, amount) *before* the joins.  Member and offer attributes are a
function of customer_id and offer_id (both dimension keys are unique), so this
gives exactly the distinct 13-column rows while shuffling the narrow parsed
rows instead of the wide joined ones.  Grouping on all five columns also
spreads a very busy member's rows over many tasks.

The analyses take the enriched (clean) events ``v``.  Each ``*_SQL``
constant states the same result in SQL over views named after the input
tables; the tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.bands import age_band, income_band, known_age
from storelens.functions.cumulative import running_total_desc
from storelens.functions.joins import join_dimension
from storelens.functions.payload import amount_of, checked_payload, offer_id_of, plain_amount, plain_offer_id, wrapped_payload
from storelens.functions.rates import percent_half_up
from storelens.sources.schemas import AMOUNT, ENRICHED_EVENTS

RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
UNKNOWN_GENDER = "Unknown"

ENRICHED_COLUMNS = [f.name for f in ENRICHED_EVENTS.fields]
EVENT_KEY = ["time", "event", "customer_id", "offer_id", "amount"]


def _is(event: str) -> Column:
    return F.col("event") == event


# ---------------------------------------------------------------- preparation


def parse_event_payload(events: DataFrame) -> DataFrame:
    """customer_id, event, time, offer_id, amount from the raw log; fails the
    job on a payload that is not a JSON object.

    The parsed fields come out of a one-element ``inline`` generator.  The
    optimizer does not push filters on generator output beneath the
    generator, so a filter on ``offer_id`` or ``amount`` (for instance the
    not-null filter it infers from the join to the offer catalogue) runs on the
    parsed value instead of being rewritten into a second parse of the text."""
    value, rest = F.col("value"), ["customer_id", "event", "time", "value"]
    plain = events.select(*rest, plain_offer_id(value).alias("_offer_id"), plain_amount(value).alias("_amount"))
    other = F.col("_offer_id").isNull() & F.col("_amount").isNull()
    with_payload = plain.select(*rest, "_offer_id", "_amount", F.when(other, wrapped_payload(value)).alias("_w"))
    payload = F.when(other, checked_payload(F.col("_w"), value))
    fields = F.struct(
        F.coalesce("_offer_id", offer_id_of(payload)).alias("offer_id"),
        F.coalesce("_amount", amount_of(payload)).cast(AMOUNT).alias("amount"),
    )
    return with_payload.select("customer_id", "event", "time", F.inline(F.array(fields)))


def member_attributes(customers: DataFrame, null_rules: bool) -> DataFrame:
    """customer_id, gender, age, income, member_since; with ``null_rules`` a
    null gender reads 'Unknown' and the unknown-age marker becomes null."""
    gender = F.col("gender")
    age = F.col("age")
    if null_rules:
        gender = F.coalesce(gender, F.lit(UNKNOWN_GENDER))
        age = known_age(age)
    return customers.select(
        "customer_id",
        gender.alias("gender"),
        age.alias("age"),
        "income",
        F.to_date(F.col("became_member_on").cast("string"), "yyyyMMdd").alias("member_since"),
    )


def attach_dimensions(parsed: DataFrame, customers: DataFrame, offers: DataFrame, null_rules: bool) -> DataFrame:
    """Join parsed events to members (inner) and offers (left), each broadcast when
    proven small, and return the 13 enriched columns."""
    members = member_attributes(customers, null_rules)
    return attach_offers(join_dimension(parsed, members, "customer_id"), offers).select(*ENRICHED_COLUMNS)


def attach_offers(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Parsed events with their offer's attributes, null for unknown offers."""
    catalogue = offers.select("offers_id", "offer_type", "difficulty", "reward", "duration")
    return join_dimension(parsed, catalogue, parsed["offer_id"] == catalogue["offers_id"], "left").drop("offers_id")


def of_known_members(per_member: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of members in the member table.  Analyses per member sum up the events
    first and then come here, so the join sees a few rows of each member, not
    all events of a busy one.  Member ids are unique; the join is an inner one
    because the optimizer would move a semi join back before the sums."""
    return per_member.join(customers.select("customer_id"), "customer_id")


EVENT_SPREAD = ["customer_id", "time", "event"]


def distinct_parsed_events(events: DataFrame) -> DataFrame:
    """Distinct parsed events.

    The raw rows are hashed on (customer_id, time, event) before the payload
    is parsed.  That one shuffle is the one the repeat removal needs anyway
    (the five parsed key columns include these three), so the parse, the
    costliest step per row, runs spread over the shuffle partitions whatever
    the layout of the input files, and a busy member's rows spread over their
    many (time, event) values.  The partition count is the session's shuffle
    partition count, stated so that adaptive execution does not merge the
    partitions by their byte size: the rows are small, but the parse is not
    cheap."""
    return parse_event_payload(spread_events(events)).distinct()


def spread_events(events: DataFrame) -> DataFrame:
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(parts, *EVENT_SPREAD)


def enrich_events(events: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Every event row of a known member, repeats included, before the null
    rules."""
    return attach_dimensions(parse_event_payload(events), customers, offers, null_rules=False)


def dedupe_events(events: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct enriched rows, before the null rules."""
    return attach_dimensions(distinct_parsed_events(events), customers, offers, null_rules=False)


def clean_events(events: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """The clean enriched event table every rewards analysis reads."""
    return attach_dimensions(distinct_parsed_events(events), customers, offers, null_rules=True)


_PARSED_CTE = """
parsed AS (
  SELECT customer_id, event, time, CAST(replace(value, '''', '"') AS JSON) AS j FROM reward_events
), p AS (
  SELECT customer_id, event, time, COALESCE(j->>'offer id', j->>'offer_id') AS offer_id,
         CAST(j->>'amount' AS DECIMAL(38,18)) AS amount
  FROM parsed
)"""

_ENRICH_SELECT = """
  e.time, e.event, e.customer_id, {gender} AS gender, {age} AS age, c.income,
  CAST(strptime(CAST(c.became_member_on AS VARCHAR), '%Y%m%d') AS DATE) AS member_since,
  e.offer_id, e.amount, o.offer_type, o.difficulty, o.reward, o.duration
FROM p e JOIN reward_customers c ON e.customer_id = c.customer_id
LEFT JOIN reward_offers o ON e.offer_id = o.offers_id"""

ENRICH_EVENTS_SQL = "WITH " + _PARSED_CTE + "\nSELECT " + _ENRICH_SELECT.format(gender="c.gender", age="c.age")
DEDUPE_EVENTS_SQL = (
    "WITH " + _PARSED_CTE + "\nSELECT DISTINCT " + _ENRICH_SELECT.format(gender="c.gender", age="c.age")
)
CLEAN_EVENTS_SQL = (
    "WITH "
    + _PARSED_CTE
    + "\nSELECT DISTINCT "
    + _ENRICH_SELECT.format(gender="COALESCE(c.gender, 'Unknown')", age="NULLIF(c.age, 118)")
)
CLEAN_CTE = _PARSED_CTE + ", clean AS (\nSELECT DISTINCT " + _ENRICH_SELECT.format(
    gender="COALESCE(c.gender, 'Unknown')", age="NULLIF(c.age, 118)"
) + "\n)"
_DEDUPED_CTE = _PARSED_CTE + ", deduped AS (\nSELECT DISTINCT " + _ENRICH_SELECT.format(
    gender="c.gender", age="c.age"
) + "\n)"
PARSE_EVENT_PAYLOAD_SQL = "WITH " + _PARSED_CTE + "\nSELECT customer_id, event, time, offer_id, amount FROM p"


def duplicate_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Groups of (time, event, customer_id, offer_id) with more than one row
    among known members' events, before any repeat removal.  Null offer ids
    group together.

    Counting happens first, on the parsed rows; only groups with repeats go
    through the join with the member table.  As in
    ``distinct_parsed_events``, the raw rows are hashed before the parse; the
    count needs no further shuffle."""
    counted = (
        parse_event_payload(spread_events(events))
        .groupBy("time", "event", "customer_id", "offer_id")
        .agg(F.count(F.lit(1)).alias("duplicate"))
        .where(F.col("duplicate") > 1)
    )
    return of_known_members(counted, customers).select("time", "event", "customer_id", "offer_id", "duplicate")


DUPLICATE_EVENTS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """
SELECT time, event, customer_id, offer_id, COUNT(*) AS duplicate
FROM p WHERE customer_id IN (SELECT customer_id FROM reward_customers)
GROUP BY time, event, customer_id, offer_id HAVING COUNT(*) > 1
"""
)


def customer_events_at(deduped: DataFrame, customer_id: str, time: int) -> DataFrame:
    """Spot check: one member's deduplicated enriched rows at one time."""
    return deduped.where((F.col("customer_id") == F.lit(customer_id)) & (F.col("time") == F.lit(time)))


def busiest_repeat(events: DataFrame, customers: DataFrame) -> DataFrame:
    """The (customer_id, time) of the most repeated event group, ties broken by
    time then customer: a data-derived target for ``customer_events_at``."""
    return (
        duplicate_events(events, customers)
        .orderBy(F.desc("duplicate"), F.asc("time"), F.asc("customer_id"))
        .select("customer_id", "time")
        .limit(1)
    )


def customer_events_at_busiest(events: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """``customer_events_at`` for the member and time of the most repeated
    event group.  The target is joined in (one row), never collected, and first,
    so only its events are shuffled."""
    target = busiest_repeat(events, customers)
    return dedupe_events(events.join(F.broadcast(target), ["customer_id", "time"], "left_semi"), customers, offers)


CUSTOMER_EVENTS_AT_BUSIEST_SQL = (
    "WITH "
    + _DEDUPED_CTE
    + """, dup AS (
  SELECT time, customer_id, COUNT(*) AS n FROM p
  WHERE customer_id IN (SELECT customer_id FROM reward_customers)
  GROUP BY time, event, customer_id, offer_id HAVING COUNT(*) > 1
), target AS (
  SELECT customer_id, time FROM dup ORDER BY n DESC, time, customer_id LIMIT 1
)
SELECT d.* FROM deduped d JOIN target t ON d.customer_id = t.customer_id AND d.time = t.time
"""
)


def missing_gender_events(deduped: DataFrame) -> DataFrame:
    """Deduplicated enriched rows whose member has no gender."""
    return deduped.where(F.col("gender").isNull())


MISSING_GENDER_EVENTS_SQL = "WITH " + _DEDUPED_CTE + "\nSELECT * FROM deduped WHERE gender IS NULL"


def unknown_reference_events(events: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Raw event rows (repeats included) that name a member missing from the
    member table or an offer missing from the catalogue, counted per problem
    and event.  A row can have both problems.

    Rows are first counted per (customer_id, event, offer_id), so the joins
    see each combination once however many times it repeats."""
    counted = (
        parse_event_payload(events)
        .groupBy("customer_id", "event", "offer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    members = customers.select("customer_id", F.lit(True).alias("_member"))
    catalogue = offers.select(F.col("offers_id"), F.lit(True).alias("_offer"))
    flagged = counted.join(members, "customer_id", "left")
    flagged = join_dimension(flagged, catalogue, flagged["offer_id"] == catalogue["offers_id"], "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_member").isNull(), F.lit("unknown_customer")),
            F.when(F.col("offer_id").isNotNull() & F.col("_offer").isNull(), F.lit("unknown_offer")),
        )
    )
    return (
        flagged.select("event", "_rows", F.explode(problems).alias("problem"))
        .groupBy("problem", "event")
        .agg(F.sum("_rows").cast("bigint").alias("rows"))
        .select("problem", "event", "rows")
        .orderBy("problem", "event")
    )


UNKNOWN_REFERENCE_EVENTS_SQL = (
    "WITH "
    + _PARSED_CTE
    + """, flagged AS (
  SELECT p.event,
         c.customer_id IS NULL AS unknown_customer,
         p.offer_id IS NOT NULL AND o.offers_id IS NULL AS unknown_offer
  FROM p LEFT JOIN reward_customers c ON p.customer_id = c.customer_id
  LEFT JOIN reward_offers o ON p.offer_id = o.offers_id
)
SELECT 'unknown_customer' AS problem, event, COUNT(*) AS rows FROM flagged WHERE unknown_customer GROUP BY event
UNION ALL
SELECT 'unknown_offer' AS problem, event, COUNT(*) AS rows FROM flagged WHERE unknown_offer GROUP BY event
"""
)


# ---------------------------------------------------------------- segments


def with_segments(v: DataFrame) -> DataFrame:
    return v.withColumn("age_distribution", age_band(F.col("age"))).withColumn(
        "income_level", income_band(F.col("income"))
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Age band and income band of every member.  Unknown age (118) takes the
    oldest band and a null income the top band."""
    return customers.select(
        "customer_id",
        age_band(known_age(F.col("age"))).alias("age_distribution"),
        income_band(F.col("income")).alias("income_level"),
    )


_AGE_CASE = """CASE WHEN {a} < 29 THEN 'Gen Z (<29 tahun)'
     WHEN {a} >= 29 AND {a} <= 40 THEN 'Gen Millenial (29-40)'
     WHEN {a} >= 41 AND {a} <= 56 THEN 'Gen X (41-56)'
     ELSE 'Gen Boomer (> 56)' END"""
_INCOME_CASE = """CASE WHEN {i} < 30000 THEN 'Lower Class'
     WHEN {i} >= 30000 AND {i} <= 58020 THEN 'Lower Middle'
     WHEN {i} >= 58021 AND {i} <= 94000 THEN 'Upper Middle'
     ELSE 'Upper Class' END"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_id, {_AGE_CASE.format(a="NULLIF(age, 118)")} AS age_distribution,
       {_INCOME_CASE.format(i="income")} AS income_level
FROM reward_customers
"""


def _loyal(v: DataFrame) -> DataFrame:
    return v.where(F.col("age").isNotNull() & F.col("event").isin(COMPLETED, TRANSACTION))


def loyal_segment_pareto(v: DataFrame) -> DataFrame:
    """Members of known age who completed an offer or bought something, per age
    and income segment, with their share and running share (largest segment
    first, ties sharing a running share), both in percent to 2 places."""
    per_segment = (
        with_segments(_loyal(v))
        .groupBy("age_distribution", "income_level")
        .agg(F.count_distinct("customer_id").alias("total_customer"))
    )
    cum = running_total_desc(per_segment, "total_customer", "total_customer", running_col="_cum", total_col="_g")
    return cum.select(
        "age_distribution",
        "income_level",
        "total_customer",
        percent_half_up("total_customer", "_g").alias("percentage"),
        percent_half_up("_cum", "_g").alias("cumulative_percentage"),
    ).orderBy(F.desc("total_customer"), "age_distribution", "income_level")


_LOYAL_SEGMENTS = f"""
seg AS (
  SELECT {_AGE_CASE.format(a="age")} AS age_distribution, {_INCOME_CASE.format(i="income")} AS income_level,
         COUNT(DISTINCT customer_id) AS total_customer
  FROM clean WHERE age IS NOT NULL AND event IN ('offer completed', 'transaction')
  GROUP BY 1, 2
)"""

LOYAL_SEGMENT_PARETO_SQL = (
    "WITH "
    + CLEAN_CTE
    + ", "
    + _LOYAL_SEGMENTS
    + """, cum AS (
  SELECT *, SUM(total_customer) OVER (ORDER BY total_customer DESC) AS running,
            SUM(total_customer) OVER () AS g
  FROM seg
)
SELECT age_distribution, income_level, total_customer,
       CAST((20000 * total_customer + g) // (2 * g) AS DOUBLE) / 100.0 AS percentage,
       CAST((20000 * running + g) // (2 * g) AS DOUBLE) / 100.0 AS cumulative_percentage
FROM cum ORDER BY total_customer DESC, 1, 2
"""
)


def approx_loyal_segment_customers(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate active members per segment (HyperLogLog++ sketches merge
    map-side, so no task holds a segment's member ids)."""
    return (
        with_segments(_loyal(v))
        .groupBy("age_distribution", "income_level")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def loyal_customers_by_gender(v: DataFrame) -> DataFrame:
    """Active members of known age per cleaned gender, with their share in
    percent to 2 places."""
    per_gender = _loyal(v).groupBy("gender").agg(F.count_distinct("customer_id").alias("total_customer"))
    grand = per_gender.agg(F.sum("total_customer")).scalar()
    return per_gender.select(
        "gender", "total_customer", percent_half_up(F.col("total_customer"), grand).alias("percentage")
    ).orderBy(F.desc("total_customer"), "gender")


LOYAL_CUSTOMERS_BY_GENDER_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, g AS (
  SELECT gender, COUNT(DISTINCT customer_id) AS total_customer FROM clean
  WHERE age IS NOT NULL AND event IN ('offer completed', 'transaction') GROUP BY gender
)
SELECT gender, total_customer,
       CAST((20000 * total_customer + s) // (2 * s) AS DOUBLE) / 100.0 AS percentage
FROM g, (SELECT SUM(total_customer) AS s FROM g) t
"""
)


def loyal_segments_by_gender(v: DataFrame) -> DataFrame:
    """Active members of known age per age band, income band and cleaned gender,
    with their share in percent to 2 places."""
    per_segment = (
        with_segments(_loyal(v))
        .groupBy("age_distribution", "income_level", "gender")
        .agg(F.count_distinct("customer_id").alias("total_customer"))
    )
    grand = per_segment.agg(F.sum("total_customer")).scalar()
    return per_segment.withColumn("percentage", percent_half_up(F.col("total_customer"), grand)).orderBy(
        F.desc("total_customer"), "age_distribution", "income_level", "gender"
    )


LOYAL_SEGMENTS_BY_GENDER_SQL = (
    "WITH "
    + CLEAN_CTE
    + f""", g AS (
  SELECT {_AGE_CASE.format(a="age")} AS age_distribution, {_INCOME_CASE.format(i="income")} AS income_level, gender,
         COUNT(DISTINCT customer_id) AS total_customer
  FROM clean WHERE age IS NOT NULL AND event IN ('offer completed', 'transaction') GROUP BY 1, 2, 3
)
SELECT g.*, CAST((20000 * total_customer + s) // (2 * s) AS DOUBLE) / 100.0 AS percentage
FROM g, (SELECT SUM(total_customer) AS s FROM g) t
"""
)


def offer_success_by_segment(v: DataFrame) -> DataFrame:
    """Distinct members of known age with a completion, per offer type and
    segment.  Completions of unknown offers group under a null type."""
    return (
        with_segments(v.where(F.col("age").isNotNull() & _is(COMPLETED)))
        .groupBy("offer_type", "age_distribution", "income_level")
        .agg(F.count_distinct("customer_id").alias("successful_customers"))
        .orderBy(
            F.desc("successful_customers"),
            F.asc_nulls_last("offer_type"),
            "age_distribution",
            "income_level",
        )
    )


OFFER_SUCCESS_BY_SEGMENT_SQL = (
    "WITH "
    + CLEAN_CTE
    + f"""
SELECT offer_type, {_AGE_CASE.format(a="age")} AS age_distribution, {_INCOME_CASE.format(i="income")} AS income_level,
       COUNT(DISTINCT customer_id) AS successful_customers
FROM clean WHERE age IS NOT NULL AND event = 'offer completed'
GROUP BY 1, 2, 3
ORDER BY successful_customers DESC, offer_type NULLS LAST, 2, 3
"""
)


def approx_successful_customers_by_type(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members with a completion, per offer type (null
    type for unknown offers)."""
    return (
        v.where(_is(COMPLETED))
        .groupBy("offer_type")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def completion_rate_by_segment(v: DataFrame) -> DataFrame:
    """Receipts, completions and completion rate per age and income segment,
    members of known age only."""
    return (
        with_segments(v.where(F.col("age").isNotNull()))
        .groupBy("age_distribution", "income_level")
        .agg(F.count_if(_is(RECEIVED)).alias("total_received"), F.count_if(_is(COMPLETED)).alias("total_completed"))
        .withColumn("completion_rate", percent_half_up("total_completed", "total_received"))
        .orderBy("age_distribution", "income_level")
    )


COMPLETION_RATE_BY_SEGMENT_SQL = (
    "WITH "
    + CLEAN_CTE
    + f""", s AS (
  SELECT {_AGE_CASE.format(a="age")} AS age_distribution, {_INCOME_CASE.format(i="income")} AS income_level,
         CAST(COUNT(CASE WHEN event = 'offer received' THEN 1 END) AS BIGINT) AS total_received,
         CAST(COUNT(CASE WHEN event = 'offer completed' THEN 1 END) AS BIGINT) AS total_completed
  FROM clean WHERE age IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST((20000 * total_completed + total_received) // NULLIF(2 * total_received, 0) AS DOUBLE) / 100.0
          AS completion_rate
FROM s ORDER BY 1, 2
"""
)


# ---------------------------------------------------------------- offers


def completed_offers_by_type(v: DataFrame) -> DataFrame:
    """Completions per offer type; unknown offers form the null type."""
    return (
        v.where(_is(COMPLETED))
        .groupBy("offer_type")
        .agg(F.count(F.lit(1)).alias("total_completed"))
        .orderBy(F.desc("total_completed"), F.asc_nulls_last("offer_type"))
    )


COMPLETED_OFFERS_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT offer_type, COUNT(*) AS total_completed FROM clean WHERE event = 'offer completed'
GROUP BY offer_type ORDER BY total_completed DESC, offer_type NULLS LAST
"""
)


def unseen_completions(v: DataFrame) -> DataFrame:
    """Completions per member and offer type, those of offers that the member had not
    viewed by then, and the catalogue rewards paid for these.  Without an offer id a
    completion is unseen.

    Events are first counted per member, offer and hour, so the window that
    finds the first view sorts a row per hour of the test at most."""
    hours = (
        v.where(F.col("event").isin(VIEWED, COMPLETED))
        .groupBy("customer_id", "offer_id", "offer_type", "reward", "time")
        .agg(F.count_if(_is(COMPLETED)).alias("_completed"), F.max(_is(VIEWED)).alias("_viewed"))
    )
    first_view = F.min(F.when(F.col("_viewed"), F.col("time"))).over(Window.partitionBy("customer_id", "offer_id"))
    seen = F.col("offer_id").isNotNull() & F.coalesce(F.col("_first_view") <= F.col("time"), F.lit(False))
    unseen = F.when(seen, F.lit(0)).otherwise(F.col("_completed"))
    per_member = hours.withColumn("_first_view", first_view).where("_completed > 0").groupBy("customer_id", "offer_type")
    return per_member.agg(
        F.sum("_completed").alias("completed"), F.sum(unseen).alias("unseen"), F.sum(unseen * F.col("reward")).alias("unseen_reward")
    )


def unseen_completions_by_type(per_member: DataFrame) -> DataFrame:
    """The sums of ``unseen_completions`` per offer type; completions of unknown
    offers form the null type."""
    return (
        per_member.groupBy("offer_type")
        .agg(
            F.sum("completed").alias("completed"),
            F.sum("unseen").alias("unseen"),
            F.coalesce(F.sum("unseen_reward"), F.lit(0)).cast("bigint").alias("unseen_reward"),
        )
        .select("offer_type", "completed", "unseen", percent_half_up("unseen", "completed").alias("unseen_rate"), "unseen_reward")
        .orderBy(F.desc("unseen"), F.asc_nulls_last("offer_type"))
    )


UNSEEN_COMPLETIONS_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, c AS (
  SELECT offer_type, reward, NOT EXISTS (
    SELECT 1 FROM clean w WHERE w.event = 'offer viewed' AND w.customer_id = v.customer_id
      AND w.offer_id = v.offer_id AND w.time <= v.time) AS unseen
  FROM clean v WHERE event = 'offer completed'
), t AS (
  SELECT offer_type, COUNT(*) AS completed, COUNT(*) FILTER (unseen) AS unseen,
         CAST(COALESCE(SUM(reward) FILTER (unseen), 0) AS BIGINT) AS unseen_reward
  FROM c GROUP BY offer_type
)
SELECT offer_type, completed, unseen, CAST((20000 * unseen + completed) // (2 * completed) AS DOUBLE) / 100.0 AS unseen_rate,
       unseen_reward
FROM t
"""
)


def offer_completion_rate(v: DataFrame) -> DataFrame:
    """Completions as a percentage of receipts per known offer type.  Events
    are not paired, so the rate can pass 100; no receipts gives null, which
    sorts first."""
    return (
        v.where(F.col("offer_type").isNotNull())
        .groupBy("offer_type")
        .agg(F.count_if(_is(COMPLETED)).alias("total_completed"), F.count_if(_is(RECEIVED)).alias("total_received"))
        .withColumn("completion_rate", percent_half_up("total_completed", "total_received"))
        .orderBy(F.desc_nulls_first("completion_rate"), "offer_type")
    )


OFFER_COMPLETION_RATE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, s AS (
  SELECT offer_type,
         CAST(COUNT(CASE WHEN event = 'offer completed' THEN 1 END) AS BIGINT) AS total_completed,
         CAST(COUNT(CASE WHEN event = 'offer received' THEN 1 END) AS BIGINT) AS total_received
  FROM clean WHERE offer_type IS NOT NULL GROUP BY offer_type
)
SELECT *, CAST((20000 * total_completed + total_received) // NULLIF(2 * total_received, 0) AS DOUBLE) / 100.0
          AS completion_rate
FROM s ORDER BY completion_rate DESC NULLS FIRST, offer_type
"""
)


def offer_funnel_by_type(v: DataFrame) -> DataFrame:
    """Receipts, views and completions per known offer type, with view and
    completion rates against receipts."""
    return (
        v.where(F.col("offer_type").isNotNull())
        .groupBy("offer_type")
        .agg(
            F.count_if(_is(RECEIVED)).alias("received"),
            F.count_if(_is(VIEWED)).alias("viewed"),
            F.count_if(_is(COMPLETED)).alias("completed"),
        )
        .withColumn("view_rate", percent_half_up("viewed", "received"))
        .withColumn("completion_rate", percent_half_up("completed", "received"))
        .orderBy("offer_type")
    )


OFFER_FUNNEL_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, s AS (
  SELECT offer_type,
         CAST(COUNT(CASE WHEN event = 'offer received' THEN 1 END) AS BIGINT) AS received,
         CAST(COUNT(CASE WHEN event = 'offer viewed' THEN 1 END) AS BIGINT) AS viewed,
         CAST(COUNT(CASE WHEN event = 'offer completed' THEN 1 END) AS BIGINT) AS completed
  FROM clean WHERE offer_type IS NOT NULL GROUP BY offer_type
)
SELECT *, CAST((20000 * viewed + received) // NULLIF(2 * received, 0) AS DOUBLE) / 100.0 AS view_rate,
          CAST((20000 * completed + received) // NULLIF(2 * received, 0) AS DOUBLE) / 100.0 AS completion_rate
FROM s ORDER BY offer_type
"""
)


def offer_completion_rate_by_offer(v: DataFrame) -> DataFrame:
    """Receipts, completions and completion rate per individual offer id,
    offers missing from the catalogue included (null type)."""
    return (
        v.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id", "offer_type")
        .agg(F.count_if(_is(RECEIVED)).alias("total_received"), F.count_if(_is(COMPLETED)).alias("total_completed"))
        .withColumn("completion_rate", percent_half_up("total_completed", "total_received"))
        .orderBy("offer_id")
    )


OFFER_COMPLETION_RATE_BY_OFFER_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, s AS (
  SELECT offer_id, offer_type,
         CAST(COUNT(CASE WHEN event = 'offer received' THEN 1 END) AS BIGINT) AS total_received,
         CAST(COUNT(CASE WHEN event = 'offer completed' THEN 1 END) AS BIGINT) AS total_completed
  FROM clean WHERE offer_id IS NOT NULL GROUP BY offer_id, offer_type
)
SELECT *, CAST((20000 * total_completed + total_received) // NULLIF(2 * total_received, 0) AS DOUBLE) / 100.0
          AS completion_rate
FROM s ORDER BY offer_id
"""
)


def offer_reward_cost_by_type(v: DataFrame) -> DataFrame:
    """Per known offer type: completions, rewards paid on them and the spend
    the offers required (their difficulty), with the rewards as a percentage
    of that spend: what the programme gives back per unit of required
    purchase.  Informational offers require nothing, so their share is null."""
    done = v.where(_is(COMPLETED) & F.col("offer_type").isNotNull())
    return (
        done.groupBy("offer_type")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.coalesce(F.sum("reward"), F.lit(0)).cast("bigint").alias("rewards_paid"),
            F.coalesce(F.sum("difficulty"), F.lit(0)).cast("bigint").alias("spend_required"),
        )
        .withColumn("reward_share", percent_half_up("rewards_paid", "spend_required"))
        .orderBy("offer_type")
    )


OFFER_REWARD_COST_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, s AS (
  SELECT offer_type, COUNT(*) AS completions,
         CAST(COALESCE(SUM(reward), 0) AS BIGINT) AS rewards_paid,
         CAST(COALESCE(SUM(difficulty), 0) AS BIGINT) AS spend_required
  FROM clean WHERE event = 'offer completed' AND offer_type IS NOT NULL GROUP BY offer_type
)
SELECT *, CAST((20000 * rewards_paid + spend_required) // NULLIF(2 * spend_required, 0) AS DOUBLE) / 100.0
          AS reward_share
FROM s ORDER BY offer_type
"""
)


# ---------------------------------------------------------------- view -> purchase

INFORMATIONAL = "informational"
HORIZON = 1


def view_ticks(v: DataFrame, horizon: int, by_type: bool) -> DataFrame:
    """Views counted per (customer_id, tick[, offer_type]), where a view at time
    t covers ticks t .. t + horizon.  Counting first bounds every member,
    however busy, to one row per tick."""
    keys = ["customer_id", "tick"] + (["offer_type"] if by_type else [])
    return (
        v.where(_is(VIEWED) & F.col("offer_type").isNotNull())
        .select("customer_id", "offer_type", "time", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("_k"))
        .withColumn("tick", F.col("time") + F.col("_k"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_views"))
    )


def transactions_per_tick(v: DataFrame) -> DataFrame:
    return (
        v.where(_is(TRANSACTION))
        .groupBy("customer_id", F.col("time").alias("tick"))
        .agg(F.count(F.lit(1)).alias("_tx"))
    )


def post_view_transactions(v: DataFrame, offer_type: str = INFORMATIONAL, horizon: int = HORIZON) -> DataFrame:
    """Pairs of a view of an offer of ``offer_type`` and a transaction by the
    same member from the view time to ``horizon`` later, both included.  One
    row: distinct members over the pairs and the number of pairs (a purchase
    near two views counts twice).  Offer duration is ignored.

    Instead of a self-join of events, views are expanded into the
    ``horizon + 1`` ticks they cover and counted per (member, tick);
    transactions are counted per (member, time); the pair count is the sum of
    products of the two counts on an equi-join.  A member with many events adds
    at most one row per tick on each side."""
    views = view_ticks(v.where(F.col("offer_type") == F.lit(offer_type)), horizon, by_type=False)
    pairs = views.join(transactions_per_tick(v), ["customer_id", "tick"], "inner")
    return pairs.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.col("_views") * F.col("_tx")), F.lit(0)).cast("bigint").alias("transactions"),
    )


POST_VIEW_TRANSACTIONS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT COUNT(DISTINCT t.customer_id) AS customers, COUNT(*) AS transactions
FROM clean v JOIN clean t ON v.customer_id = t.customer_id
WHERE v.offer_type = 'informational' AND v.event = 'offer viewed' AND t.event = 'transaction'
  AND t.time >= v.time AND t.time <= v.time + 1
"""
)


def post_view_transactions_by_type(v: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``post_view_transactions`` for every known offer type with a view; a
    type whose views have no following purchase gives (0, 0)."""
    views = view_ticks(v, horizon, by_type=True)
    paired = views.join(transactions_per_tick(v), ["customer_id", "tick"], "left")
    return (
        paired.groupBy("offer_type")
        .agg(
            F.count_distinct(F.when(F.col("_tx").isNotNull(), F.col("customer_id"))).alias("customers"),
            F.coalesce(F.sum(F.col("_views") * F.col("_tx")), F.lit(0)).cast("bigint").alias("transactions"),
        )
        .orderBy("offer_type")
    )


POST_VIEW_TRANSACTIONS_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, vt AS (SELECT DISTINCT offer_type FROM clean WHERE event = 'offer viewed' AND offer_type IS NOT NULL),
pairs AS (
  SELECT v.offer_type, t.customer_id
  FROM clean v JOIN clean t ON v.customer_id = t.customer_id
  WHERE v.offer_type IS NOT NULL AND v.event = 'offer viewed' AND t.event = 'transaction'
    AND t.time >= v.time AND t.time <= v.time + 1
)
SELECT vt.offer_type, COUNT(DISTINCT p.customer_id) AS customers, COUNT(p.customer_id) AS transactions
FROM vt LEFT JOIN pairs p ON p.offer_type = vt.offer_type
GROUP BY vt.offer_type ORDER BY vt.offer_type
"""
)


HOURS_PER_DAY = 24


def open_offer_views(v: DataFrame) -> DataFrame:
    """Views of catalogue offers counted per (member, offer, time), each with
    the time of the member's latest receipt of that offer at or before the
    view and the hour the offer then closes: receipt + 24 * duration.  A view
    is open when it has such a receipt and comes no later than the close.

    Receipts and views are first counted per (member, offer, time), so the
    window that carries the latest receipt forward holds at most one row per
    hour for a member and offer, however many events they have."""
    per_hour = (
        v.where((_is(RECEIVED) | _is(VIEWED)) & F.col("offer_type").isNotNull())
        .groupBy("customer_id", "offer_id", "offer_type", "duration", "time")
        .agg(F.count_if(_is(RECEIVED)).alias("_received"), F.count_if(_is(VIEWED)).alias("_views"))
    )
    so_far = (
        Window.partitionBy("customer_id", "offer_id")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    received_at = F.max(F.when(F.col("_received") > 0, F.col("time"))).over(so_far)
    closes_at = F.col("received_at") + F.lit(HOURS_PER_DAY) * F.col("duration")
    return (
        per_hour.withColumn("received_at", received_at)
        .where(F.col("_views") > 0)
        .withColumn("closes_at", closes_at)
        .withColumn("is_open", F.coalesce(F.col("time") <= F.col("closes_at"), F.lit(False)))
    )


def open_window_purchases(v: DataFrame) -> DataFrame:
    """Per (member, offer type) viewed: views, open views, purchases made
    between a view and the offer's close, counted once per open view they
    follow, and their spend.

    Windows run up to ten days, so views are not expanded into hours.  Each
    open view instead becomes two markers on its member's time line, at its
    start (before purchases of that hour) and at its close (after them); a
    repeated identical view repeats its markers.  Running totals of the
    member's purchases and spend, counted per hour first, give at each marker
    what was bought so far, and a view's share is the difference between its
    two markers: a signed sum with no multiplication, so the spend stays exact
    in the amount's decimal type.  The view counts ride on the same time line
    as rows that move no total, so the views are read once.  On the clean event
    table a member's time line holds at most one purchase row per hour and
    three rows per (offer, hour) viewed, however busy the member is."""
    views = open_offer_views(v).select(
        "customer_id", "offer_type", "time", "closes_at", "is_open", "_views",
        F.explode(F.sequence(F.lit(1), F.col("_views").cast("int"))).alias("_copy"),
    )
    opened = views.where(F.col("is_open"))
    purchases = (
        v.where(_is(TRANSACTION))
        .groupBy("customer_id", F.col("time").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_tx"), F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("_spend"))
    )
    no_type = F.lit(None).cast("string")
    no_tx = F.lit(0).cast("bigint")
    no_spend = F.lit(0).cast(AMOUNT)

    def marker(df: DataFrame, at: str, rank: int, side: int, tally: bool) -> DataFrame:
        return df.select(
            "customer_id", F.col(at).alias("_at"), F.lit(rank).alias("_rank"), no_tx.alias("_tx"),
            no_spend.alias("_spend"), "offer_type", F.lit(side).alias("_side"),
            F.lit(1 if tally else 0).alias("_view"),
            (F.col("is_open") if tally else F.lit(False)).cast("int").alias("_open"),
        )

    line = (
        purchases.select(
            "customer_id", "_at", F.lit(1).alias("_rank"), "_tx", "_spend", no_type.alias("offer_type"),
            F.lit(0).alias("_side"), F.lit(0).alias("_view"), F.lit(0).alias("_open"),
        )
        .unionByName(marker(views, "time", 0, 0, tally=True))
        .unionByName(marker(opened, "time", 0, -1, tally=False))
        .unionByName(marker(opened, "closes_at", 2, 1, tally=False))
    )
    before = (
        Window.partitionBy("customer_id")
        .orderBy("_at", "_rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = (
        line.withColumn("_tx_so_far", F.sum("_tx").over(before))
        .withColumn("_spend_so_far", F.sum("_spend").over(before))
        .where(F.col("offer_type").isNotNull())
    )
    signed_spend = (
        F.when(F.col("_side") > 0, F.col("_spend_so_far"))
        .when(F.col("_side") < 0, -F.col("_spend_so_far"))
        .otherwise(no_spend)
    )
    return marked.groupBy("customer_id", "offer_type").agg(
        F.sum("_view").cast("bigint").alias("views"),
        F.sum("_open").cast("bigint").alias("open_views"),
        F.sum(F.col("_side") * F.col("_tx_so_far")).cast("bigint").alias("transactions"),
        F.sum(signed_spend).cast(AMOUNT).alias("spend"),
    )


def offer_attribution_by_duration(per_member: DataFrame) -> DataFrame:
    """Purchases made after a member views an offer and before the offer
    closes (its latest receipt plus ``duration`` days), per offer type.

    Columns: all views of the type, open views, attributed purchases counted
    once per open view they follow (as ``post_view_transactions`` does), and
    distinct members with at least one.  Views without an earlier receipt, or
    after the offer closed, attribute nothing.  ``per_member`` comes from
    ``open_window_purchases``."""
    return (
        per_member.groupBy("offer_type")
        .agg(
            F.sum("views").cast("bigint").alias("views"),
            F.sum("open_views").cast("bigint").alias("open_views"),
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.count_if(F.col("transactions") > 0).cast("bigint").alias("customers"),
        )
        .orderBy("offer_type")
    )


OFFER_ATTRIBUTION_BY_DURATION_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, vw AS (
  SELECT v.customer_id, v.offer_type, v.duration, v.time,
         (SELECT MAX(r.time) FROM clean r
          WHERE r.event = 'offer received' AND r.customer_id = v.customer_id
            AND r.offer_id = v.offer_id AND r.time <= v.time) AS received_at
  FROM clean v WHERE v.event = 'offer viewed' AND v.offer_type IS NOT NULL
), ov AS (
  SELECT *, received_at + 24 * duration AS closes_at,
         COALESCE(time <= received_at + 24 * duration, FALSE) AS is_open
  FROM vw
), totals AS (
  SELECT offer_type, COUNT(*) AS views, CAST(COUNT(CASE WHEN is_open THEN 1 END) AS BIGINT) AS open_views
  FROM ov GROUP BY offer_type
), attributed AS (
  SELECT ov.offer_type, COUNT(*) AS transactions, COUNT(DISTINCT ov.customer_id) AS customers
  FROM ov JOIN clean t ON t.customer_id = ov.customer_id
  WHERE ov.is_open AND t.event = 'transaction' AND t.time >= ov.time AND t.time <= ov.closes_at
  GROUP BY ov.offer_type
)
SELECT t.offer_type, t.views, t.open_views,
       COALESCE(a.transactions, 0) AS transactions, COALESCE(a.customers, 0) AS customers
FROM totals t LEFT JOIN attributed a ON a.offer_type = t.offer_type
ORDER BY t.offer_type
"""
)

def offer_window_spend_by_type(per_member: DataFrame) -> DataFrame:
    """Spend of the purchases made between a view and the offer's close, per
    offer type, beside the open views and the attributed purchases (counted
    once per open view they follow, as ``offer_attribution_by_duration``
    does).  Set against ``offer_reward_cost_by_type`` it shows what each type
    returns per reward paid.  ``per_member`` comes from ``open_window_purchases``;
    the spend is exact in the amount's decimal type."""
    return (
        per_member.groupBy("offer_type")
        .agg(
            F.sum("open_views").cast("bigint").alias("open_views"),
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.coalesce(F.sum("spend"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("spend"),
        )
        .orderBy("offer_type")
    )


OFFER_WINDOW_SPEND_BY_TYPE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """, vw AS (
  SELECT v.customer_id, v.offer_type, v.duration, v.time,
         (SELECT MAX(r.time) FROM clean r
          WHERE r.event = 'offer received' AND r.customer_id = v.customer_id
            AND r.offer_id = v.offer_id AND r.time <= v.time) AS received_at
  FROM clean v WHERE v.event = 'offer viewed' AND v.offer_type IS NOT NULL
), ov AS (
  SELECT *, received_at + 24 * duration AS closes_at,
         COALESCE(time <= received_at + 24 * duration, FALSE) AS is_open
  FROM vw
), totals AS (
  SELECT offer_type, CAST(COUNT(CASE WHEN is_open THEN 1 END) AS BIGINT) AS open_views
  FROM ov GROUP BY offer_type
), attributed AS (
  SELECT ov.offer_type, COUNT(*) AS transactions, SUM(t.amount) AS spend
  FROM ov JOIN clean t ON t.customer_id = ov.customer_id
  WHERE ov.is_open AND t.event = 'transaction' AND t.time >= ov.time AND t.time <= ov.closes_at
  GROUP BY ov.offer_type
)
SELECT t.offer_type, t.open_views, COALESCE(a.transactions, 0) AS transactions,
       CAST(COALESCE(a.spend, 0) AS DECIMAL(38,18)) AS spend
FROM totals t LEFT JOIN attributed a ON a.offer_type = t.offer_type
ORDER BY t.offer_type
"""
)


# ---------------------------------------------------------------- members


def customer_event_summary(v: DataFrame) -> DataFrame:
    """Per member: events of each kind, total spend and first and last time."""
    return v.groupBy("customer_id").agg(
        F.count_if(_is(RECEIVED)).alias("received"),
        F.count_if(_is(VIEWED)).alias("viewed"),
        F.count_if(_is(COMPLETED)).alias("completed"),
        F.count_if(_is(TRANSACTION)).alias("transactions"),
        F.coalesce(F.sum(F.when(_is(TRANSACTION), F.col("amount"))), F.lit(0)).cast(AMOUNT).alias("spend"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


CUSTOMER_EVENT_SUMMARY_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT customer_id,
       CAST(COUNT(CASE WHEN event = 'offer received' THEN 1 END) AS BIGINT) AS received,
       CAST(COUNT(CASE WHEN event = 'offer viewed' THEN 1 END) AS BIGINT) AS viewed,
       CAST(COUNT(CASE WHEN event = 'offer completed' THEN 1 END) AS BIGINT) AS completed,
       CAST(COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(CASE WHEN event = 'transaction' THEN amount END), 0) AS DECIMAL(38,18)) AS spend,
       MIN(time) AS first_time, MAX(time) AS last_time
FROM clean GROUP BY customer_id
"""
)


def member_cohort_activity(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Members, buyers, transactions and spend per year members joined, from the
    rows of ``customer_event_summary``."""
    return (
        summary.join(member_attributes(customers, null_rules=True), "customer_id")
        .groupBy(F.year("member_since").alias("join_year"))
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("transactions") > 0).alias("buyers"),
            F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(AMOUNT).alias("spend"),
        )
        .orderBy("join_year")
    )


MEMBER_COHORT_ACTIVITY_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT CAST(year(member_since) AS INTEGER) AS join_year,
       COUNT(DISTINCT customer_id) AS members,
       COUNT(DISTINCT CASE WHEN event = 'transaction' THEN customer_id END) AS buyers,
       CAST(COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(CASE WHEN event = 'transaction' THEN amount END), 0) AS DECIMAL(38,18)) AS spend
FROM clean GROUP BY 1 ORDER BY 1
"""
)


# ---------------------------------------------------------------- table audit

# Declared key and string length limits of the three programme tables.
DECLARED_CONSTRAINTS = {
    "reward_offers": ("offers_id", {"offers_id": 150, "offer_type": 50}),
    "reward_customers": ("customer_id", {"customer_id": 150, "gender": 10}),
    "reward_events": (None, {"customer_id": 150, "event": 100}),
}


def hourly_transactions(v: DataFrame) -> DataFrame:
    """Per event time with a purchase: clean transaction rows, their spend and
    distinct buyers."""
    return (
        v.where(_is(TRANSACTION))
        .groupBy("time")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("spend"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .orderBy("time")
    )


HOURLY_TRANSACTIONS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT time, COUNT(*) AS transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,18)) AS spend,
       COUNT(DISTINCT customer_id) AS buyers
FROM clean WHERE event = 'transaction' GROUP BY time ORDER BY time
"""
)
