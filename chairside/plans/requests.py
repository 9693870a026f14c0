"""Jobs over the API request log: field validation, quotes and the write requests
(new bookings, status changes, cancellations, signups, profile edits) applied
as batches in arrival order, (ts, request_id).

Order-dependent rules are reduced to per-key aggregates wherever the
semantics allow ("the first registered request per email wins" is a
``min_by`` per email), so a hot key never forces a whole group into one
task.  The one true sequential rule, admission of bookings that may clash
with earlier accepted ones, folds each stylist-day with a JVM-side
``aggregate`` over its requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chairside.functions.columns import (
    SECONDS_PER_DAY, occupying_filter, status_filter, truthy, zero_if_null,
)
from chairside.functions.requests import (
    array_items, body_variant, digits_to_long, field_type, has_key, int_or_digits, is_object,
    is_string, item_id, js_trim, number_or_numeric, path_part, route, string_field,
)
from chairside.operators.intervals import interval_bins
from chairside.plans.common import first_profiles
from chairside.sources.tables import tables

MONEY_SUM = DecimalType(20, 2)

BOOKINGS_PATH = r"^/api/bookings\z"
REGISTER_PATH = r"^/api/auth/register\z"
PROFILE_PATH = r"^/api/profile\z"
STATUS_PATH = r"^/api/bookings/admin/([^/]+)/status\z"
CANCEL_PATH = r"^/api/bookings/([^/]+)/cancel\z"
SERVICES_PATH = r"^/api/services\z"
SERVICE_ID_PATH = r"^/api/services/([0-9]+)\z"
TOGGLE_PATH = r"^/api/services/([0-9]+)/toggle-active\z"

TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
EMAIL = r"^[^@\s]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}\z"

# Validation messages, as the API returns them.
MSG_JSON = "Invalid JSON"
MSG_DATE = "Valid booking date is required"
MSG_TIME = "Valid time format required (HH:MM)"
MSG_SERVICES = "At least one service is required"
MSG_EMAIL = "Valid email is required"
MSG_PASSWORD = "Password must be at least 6 characters"
MSG_NAME = "Full name is required"
MSG_PHONE = "Phone number is required"
MSG_CATEGORY = "Category ID is required"
MSG_SERVICE_NAME = "Service name is required"
MSG_PRICE = "Price must be a positive number"
MSG_DURATION = "Duration must be at least 1 minute"

STATUS_TARGETS = ("pending", "confirmed", "completed", "cancelled")
GENDERS = ("male", "female", "other")
MAX_MINUTES = 2**31 - 1
DEFAULT_CANCEL_REASON = "Cancelled by customer"


def _order_key() -> Column:
    return F.struct(F.col("ts"), F.col("request_id"))


# ---------------------------------------------------------------- validation
def _failures(reqs: DataFrame, rules: list[tuple[str, Column, str]]) -> DataFrame:
    """One row per request and failed rule; a non-object body gives one 'body' row."""
    v = F.col("_v")
    items = [F.when(fail, F.struct(F.lit(name).alias("field"), F.lit(msg).alias("message")))
             for name, fail, msg in rules]
    checked = reqs.withColumn("_v", body_variant("body")).withColumn(
        "_fails",
        F.when(~is_object(v), F.array(F.struct(F.lit("body").alias("field"),
                                               F.lit(MSG_JSON).alias("message"))))
        .otherwise(F.filter(F.array(*items), lambda x: x.isNotNull())))
    return checked.select("request_id", F.explode("_fails").alias("_f")).select(
        "request_id", "_f.field", "_f.message")


def booking_date_of(v: Column) -> Column:
    """The requested visit date when it is a string naming a real date."""
    s = string_field(v, "booking_date")
    return F.when(s.rlike(DATE_TEXT), F.try_to_date(F.translate(s, "/", "-"), "yyyy-MM-dd"))


def booking_time_of(v: Column) -> Column:
    """The requested start in seconds when it is a string of 24-hour H:MM or HH:MM."""
    s = string_field(v, "booking_time")
    parts = F.split(s, ":")
    return F.when(s.rlike(TIME_OF_DAY),
                  parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60)


def booking_rules(v: Column) -> list[tuple[str, Column, str]]:
    items = array_items(v, "service_ids")
    return [
        ("booking_date", booking_date_of(v).isNull(), MSG_DATE),
        ("booking_time", booking_time_of(v).isNull(), MSG_TIME),
        ("service_ids", F.coalesce(F.size(items) == 0, F.lit(True)), MSG_SERVICES),
    ]


def booking_requests(t) -> DataFrame:
    return route(t, "POST", BOOKINGS_PATH)


def parsed_booking_requests(t) -> DataFrame:
    """New-booking requests with every body field parsed once into typed columns.

    ``failures`` lists the failed field rules; ``service_ids`` holds the
    listed items that read as ids (JSON integers or digit strings), null
    when service_ids is not an array.
    """
    v = F.col("_v")
    items = array_items(v, "service_ids")
    sid_given = has_key(v, "stylist_id") & (field_type(v, "stylist_id") != "VOID")
    sid = int_or_digits(v, "stylist_id")
    rules = [F.when(fail, F.struct(F.lit(name).alias("field"), F.lit(msg).alias("message")))
             for name, fail, msg in booking_rules(v)]
    failures = F.when(~is_object(v), F.array(F.struct(F.lit("body").alias("field"),
                                                      F.lit(MSG_JSON).alias("message")))) \
        .otherwise(F.filter(F.array(*rules), lambda x: x.isNotNull()))
    return booking_requests(t).withColumn("_v", body_variant("body")).select(
        "request_id", "user_id", "ts", "body",
        failures.alias("failures"),
        booking_date_of(v).alias("booking_date"), booking_time_of(v).alias("start"),
        F.coalesce(sid_given & ~F.coalesce(sid == 0, F.lit(False)), F.lit(False)).alias("_has_stylist"),
        sid.alias("sid"),
        F.when(is_object(v), F.transform(items, item_id)).alias("service_ids"),
        string_field(v, "notes").alias("notes"))


def booking_request_failures(t) -> DataFrame:
    reqs = parsed_booking_requests(t)
    return reqs.select("request_id", F.explode("failures").alias("_f")).select(
        "request_id", "_f.field", "_f.message")


def validate_booking_requests(spark: SparkSession, source) -> DataFrame:
    """Every failed field rule of each new-booking request of the API log."""
    return booking_request_failures(tables(spark, source))


def split_requests(reqs: DataFrame, failures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted requests, quarantined requests with an array of their failures)."""
    per = failures.groupBy("request_id").agg(
        F.collect_list(F.struct("field", "message")).alias("failures"))
    accepted = reqs.join(per, "request_id", "left_anti")
    quarantined = reqs.join(per, "request_id")
    return accepted, quarantined


def signup_rules(v: Column) -> list[tuple[str, Column, str]]:
    email = string_field(v, "email")
    pw = string_field(v, "password")
    name = string_field(v, "full_name")
    phone = string_field(v, "phone")
    return [
        ("email", ~F.coalesce(email.rlike(EMAIL), F.lit(False)), MSG_EMAIL),
        ("password", ~F.coalesce(F.length(pw) >= 6, F.lit(False)), MSG_PASSWORD),
        ("full_name", ~F.coalesce(F.length(js_trim(name)) > 0, F.lit(False)), MSG_NAME),
        ("phone", ~F.coalesce(F.length(js_trim(phone)) > 0, F.lit(False)), MSG_PHONE),
    ]


def signup_requests(t) -> DataFrame:
    return route(t, "POST", REGISTER_PATH)


def signup_failures(t) -> DataFrame:
    return _failures(signup_requests(t), signup_rules(F.col("_v")))


def validate_signups(spark: SparkSession, source) -> DataFrame:
    """Every failed field rule of each signup request of the API log."""
    return signup_failures(tables(spark, source))


def service_fields(v: Column) -> dict[str, Column]:
    """Typed service fields of a create or update body; null when not given validly."""
    return {
        "category_id": int_or_digits(v, "category_id"),
        "name": string_field(v, "name"),
        "price": number_or_numeric(v, "price", "double"),
        "duration": int_or_digits(v, "duration"),
    }


def service_rules(v: Column) -> list[tuple[str, Column, str]]:
    f = service_fields(v)
    return [
        ("category_id", f["category_id"].isNull(), MSG_CATEGORY),
        ("name", ~F.coalesce(F.length(js_trim(f["name"])) > 0, F.lit(False)), MSG_SERVICE_NAME),
        ("price", ~F.coalesce(f["price"] >= 0, F.lit(False)), MSG_PRICE),
        ("duration", ~F.coalesce(f["duration"].between(1, MAX_MINUTES), F.lit(False)), MSG_DURATION),
    ]


def service_write_requests(t) -> DataFrame:
    return t.where("api_requests", ((F.col("method") == "POST") & F.col("path").rlike(SERVICES_PATH))
                      | ((F.col("method") == "PUT") & F.col("path").rlike(SERVICE_ID_PATH)))


def service_request_failures(t) -> DataFrame:
    return _failures(service_write_requests(t), service_rules(F.col("_v")))


def validate_service_requests(spark: SparkSession, source) -> DataFrame:
    """Every failed field rule of each service create or update request."""
    return service_request_failures(tables(spark, source))


# ------------------------------------------------------------------- quotes
def _quote(t, reqs: DataFrame) -> DataFrame:
    """request_id -> matched active services, price, minutes, from parsed requests.

    Repeated ids count once; unknown or inactive ids drop.  The basket is
    exploded and joined to the broadcast service catalog.
    """
    ids = (reqs.select("request_id", F.explode("service_ids").alias("service_id"))
           .filter(F.col("service_id").isNotNull()).distinct())
    active = t.catalog("services").filter(truthy("is_active")).select(
        F.col("id").alias("service_id"), "price", "duration")
    return ids.join(active, "service_id").groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched"),
        F.sum("price").cast(MONEY_SUM).alias("total_price"),
        F.sum("duration").cast("bigint").alias("total_minutes"))


def quote_bookings(spark: SparkSession, source) -> DataFrame:
    """Price, length and end time of each requested service basket."""
    t = tables(spark, source)
    reqs = parsed_booking_requests(t).filter(F.col("service_ids").isNotNull())
    q = reqs.select("request_id", "start").join(_quote(t, reqs), "request_id", "left")
    quoted = F.coalesce(F.col("matched"), F.lit(0)) > 0
    end = (F.col("start") + 60 * F.col("total_minutes")) % SECONDS_PER_DAY
    return q.select("request_id", F.coalesce("matched", F.lit(0)).cast("int").alias("matched"),
                    F.when(quoted, F.col("total_price")).alias("total_price"),
                    F.when(quoted, F.col("total_minutes")).alias("total_minutes"),
                    F.when(quoted, end).cast("int").alias("end_time"), quoted.alias("quoted"))


# ---------------------------------------------------------------- admission
def _bookable_stylists(t) -> DataFrame:
    users = t.clean("users").filter(truthy("is_active")).select(F.col("id").alias("user_id"))
    return (t.clean("stylists").filter(truthy("is_available")).join(users, "user_id", "left_semi")
            .select(F.col("id").alias("sid"), F.lit(True).alias("_bookable")))


def admission_verdicts(t, calendar: DataFrame | None = None) -> DataFrame:
    """Verdict of each new-booking request, with its interval and price.

    1. invalid / no_services / stylist_unavailable are per-request checks.
    2. Requests with a stylist are checked against stored occupying
       bookings of that stylist and date with a binned interval join.
    3. The survivors of each (stylist, date) are folded in arrival order;
       a request is accepted unless it overlaps one accepted before it.

    ``calendar`` takes the place of the stored bookings: times ``s`` to ``e`` that
    a ``stylist_id`` is taken on a ``booking_date``, as requests from ``since`` up to
    ``until`` find them (their time and id; null: no limit).
    """
    reqs = parsed_booking_requests(t).filter(F.col("user_id").isNotNull())
    base = reqs.select("request_id", "user_id", "ts", "booking_date", "start", "_has_stylist", "sid",
                       (F.size("failures") > 0).alias("_invalid"))
    quotes = _quote(t, reqs)
    x = (base.join(quotes, "request_id", "left")
         .join(_bookable_stylists(t), "sid", "left")
         .join(first_profiles(t), "user_id", "left"))
    x = x.withColumn("end", F.col("start") + 60 * F.col("total_minutes"))
    pre = (F.when(F.col("_invalid"), "invalid")
           .when(F.coalesce(F.col("matched"), F.lit(0)) == 0, "no_services")
           .when(F.col("_has_stylist") & F.col("_bookable").isNull(), "stylist_unavailable"))
    x = x.withColumn("_pre", pre)
    # Every later branch (stored clashes, the fold, the final verdicts) reads
    # this per-request frame; a reliable checkpoint parses the log once.
    from chairside.sources.store import work_root
    work_root(t.spark)
    x = x.checkpoint()

    # Stored clashes: candidates are requests still open and naming a stylist.
    cands = x.filter(F.col("_pre").isNull() & F.col("_has_stylist")).select(
        "request_id", "ts", F.col("sid").alias("stylist_id"), "booking_date", "start", "end")
    if calendar is None:
        calendar = taken_times(t.where("bookings", takes_time()))
    calendar = calendar.join(cands.select("stylist_id", "booking_date").distinct(),
                             ["stylist_id", "booking_date"], "left_semi")
    clashing = _stored_clashes(cands, calendar)
    open_ = cands.join(clashing, "request_id", "left_anti")
    accepted = _fold_accept(open_)
    verdict = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
               .when(~F.col("_has_stylist"), "accepted")
               .when(F.col("_accepted"), "accepted")
               .otherwise("clash"))
    out = x.join(accepted, "request_id", "left").withColumn(
        "_accepted", F.coalesce("_accepted", F.lit(False))).withColumn("verdict", verdict)
    ok = F.col("verdict") == "accepted"
    return out.select(
        "request_id", "user_id", "ts", "verdict", "customer_id", "booking_date",
        F.when(ok, F.col("sid")).alias("stylist_id"),
        F.when(ok, F.col("start")).cast("int").alias("start_time"),
        F.when(ok, F.col("end") % SECONDS_PER_DAY).cast("int").alias("end_time"),
        F.when(ok, F.col("total_price")).alias("total_price"))


def takes_time() -> Column:
    """Filter for bookings that take a stylist's time."""
    return F.col("stylist_id").isNotNull() & F.col("end_time").isNotNull() & occupying_filter("status")


def taken_times(bookings: DataFrame, *also: str) -> DataFrame:
    """The interval ``s`` to ``e`` that each booking takes on its date; one that ends after midnight runs on."""
    end = F.when(F.col("end_time") <= F.col("booking_time"), F.col("end_time") + SECONDS_PER_DAY).otherwise(F.col("end_time"))
    return bookings.select("stylist_id", "booking_date", F.col("booking_time").alias("s"), end.alias("e"), *also)


def _stored_clashes(cands: DataFrame, stored: DataFrame) -> DataFrame:
    """request_id of candidates overlapping a stored booking, by binned equi-join."""
    c = cands.withColumn("_bin", F.explode(interval_bins(F.col("start"), F.col("end"))))
    s = stored.withColumn("_bin", F.explode(interval_bins(F.col("s"), F.col("e"))))
    hit = c.join(s, ["stylist_id", "booking_date", "_bin"]).filter(
        (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")))
    if "since" in stored.columns:
        hit = hit.filter((F.col("since").isNull() | (F.col("since") < _order_key()))
                         & (F.col("until").isNull() | (_order_key() < F.col("until"))))
    return hit.select("request_id").distinct()


def _fold_accept(cands: DataFrame) -> DataFrame:
    """Greedy admission per (stylist, date) in arrival order, on the JVM.

    The requests of one stylist-day are sorted and folded with ``aggregate``:
    the accumulator holds the accepted intervals, and a request is accepted
    unless ``exists`` finds an overlap.  Of requests for the same interval only
    the first can be accepted, so an aggregate keeps that one; a day has a
    limited number of intervals, which bounds the collected group.
    """
    empty = F.when(F.col("end") <= F.col("start"), F.col("request_id"))
    cands = cands.groupBy("stylist_id", "booking_date", "start", "end", empty.alias("_own")).agg(
        F.min(F.struct("ts", "request_id")).alias("_first")).select(
        "stylist_id", "booking_date", "start", "end", "_first.*")
    item = F.struct(F.col("ts"), F.col("request_id"), F.col("start"), F.col("end"))
    groups = cands.groupBy("stylist_id", "booking_date").agg(
        F.sort_array(F.collect_list(item)).alias("reqs"))
    zero = F.array().cast("array<struct<request_id:bigint,start:bigint,end:bigint>>")

    def step(acc, x):
        clash = F.exists(acc, lambda a: (a["start"] < x["end"]) & (x["start"] < a["end"]))
        entry = F.struct(x["request_id"].alias("request_id"), x["start"].cast("bigint").alias("start"),
                         x["end"].cast("bigint").alias("end"))
        return F.when(clash, acc).otherwise(F.concat(acc, F.array(entry)))

    folded = groups.select(F.aggregate("reqs", zero, step).alias("acc"))
    return folded.select(F.explode("acc").alias("a")).select(
        F.col("a.request_id").alias("request_id"), F.lit(True).alias("_accepted"))


def admit_bookings(spark: SparkSession, source) -> DataFrame:
    """Verdict, customer, interval and price of each new-booking request."""
    t = tables(spark, source)
    return admission_verdicts(t).select("request_id", "verdict", "customer_id", "start_time",
                                        "end_time", "total_price")


def booking_request_funnel(spark: SparkSession, source) -> DataFrame:
    """Per UTC day of the request: new-booking requests and their verdict counts."""
    t = tables(spark, source)
    v = admission_verdicts(t)

    def n(name):
        return F.count_if(F.col("verdict") == name).alias(name)

    return v.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), n("invalid"), n("no_services"),
        n("stylist_unavailable"), n("clash"), n("accepted"))


def admitted_rows(t, verdicts: DataFrame, new_profiles: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(new pending bookings, their priced lines) for accepted requests.

    Booking ids are max(bookings.id) + request_id; line ids count on from
    max(booking_services.id) in order of request and basket position. A rerun
    over the same log produces the same rows.  ``new_profiles`` (user_id, id)
    supplies the profile of requesters that had none.
    """
    acc = verdicts.filter(F.col("verdict") == "accepted")
    if new_profiles is not None:
        fresh = new_profiles.select("user_id", F.col("id").alias("_new_customer"))
        acc = acc.join(fresh, "user_id", "left").withColumn(
            "customer_id", F.coalesce("customer_id", "_new_customer"))
    top_b = t.raw("bookings").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_tb"))
    top_l = t.raw("booking_services").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_tl"))
    b = acc.join(parsed_booking_requests(t).select("request_id", "notes", "service_ids"), "request_id") \
        .crossJoin(top_b)
    bookings = b.select(
        (F.col("_tb") + F.col("request_id")).alias("id"), "customer_id", "stylist_id",
        "booking_date", F.col("start_time").alias("booking_time"), "end_time",
        F.lit("pending").alias("status"), F.col("total_price").cast("decimal(10,2)").alias("total_price"),
        "notes", F.lit(None).cast("string").alias("cancellation_reason"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(None).cast("string").alias("booking_code"))
    ids = b.select("request_id", "ts", "_tb", F.posexplode("service_ids").alias("pos", "service_id"))
    firsts = ids.filter(F.col("service_id").isNotNull()).groupBy("request_id", "ts", "_tb", "service_id") \
        .agg(F.min("pos").alias("pos"))
    active = t.catalog("services").filter(truthy("is_active")).select(
        F.col("id").alias("service_id"), "price")
    from chairside.operators.paging import positions_within
    matched = positions_within(firsts.join(active, "service_id"), [], [F.col("request_id"), F.col("pos")], "_line")
    lines = matched.crossJoin(top_l).select(
        (F.col("_tl") + F.col("_line")).alias("id"),
        (F.col("_tb") + F.col("request_id")).alias("booking_id"), "service_id", "price",
        F.col("ts").alias("created_at"))
    return bookings, lines


# ------------------------------------------------------------ status changes
def status_change_verdicts(t) -> DataFrame:
    """Verdict and completion points of each admin status change request."""
    v = body_variant("body")
    reqs = route(t, "PUT", STATUS_PATH)
    target = string_field(v, "status")
    x = reqs.select("request_id", "ts", digits_to_long(path_part(STATUS_PATH)).alias("booking_id"),
                    F.when(is_object(v), target).alias("target"),
                    (is_object(v) & has_key(v, "stylist_id")).alias("sets_stylist"),
                    int_or_digits(v, "stylist_id").alias("new_stylist"))
    b = t.bookings.select(F.col("id").alias("booking_id"), "total_price",
                          F.lit(True).alias("_exists"))
    x = x.join(b, "booking_id", "left")
    verdict = (F.when(~F.coalesce(F.col("target").isin(*STATUS_TARGETS), F.lit(False)),
                      "invalid_status")
               .when(F.col("_exists").isNull(), "not_found")
               .otherwise("applied"))
    x = x.withColumn("verdict", verdict)
    points = F.when((F.col("verdict") == "applied") & (F.col("target") == "completed"),
                    F.floor(F.col("total_price") / 10000)).otherwise(F.lit(0)).cast("bigint")
    return x.withColumn("points", points)


def apply_status_changes(spark: SparkSession, source) -> DataFrame:
    """Verdicts and completion points of the admin booking-status changes."""
    t = tables(spark, source)
    return status_change_verdicts(t).select("request_id", "booking_id", "verdict", "points")


APPLY_STATUS_CHANGES_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, path, body FROM api_requests
  WHERE method = 'PUT' AND regexp_matches(path, '^/api/bookings/admin/[^/]+/status$')
), x AS (
  SELECT request_id,
    CASE WHEN regexp_matches(regexp_extract(path, '^/api/bookings/admin/([^/]+)/status$', 1), '^[0-9]+$')
         THEN TRY_CAST(regexp_extract(path, '^/api/bookings/admin/([^/]+)/status$', 1) AS BIGINT) END AS booking_id,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'VARCHAR'
         THEN json_extract_string(body, '$.status') END AS target
  FROM r
), b AS (SELECT DISTINCT id, total_price FROM bookings)
SELECT x.request_id, x.booking_id,
  CASE WHEN x.target IS NULL OR x.target NOT IN ('pending', 'confirmed', 'completed', 'cancelled') THEN 'invalid_status'
       WHEN b.id IS NULL THEN 'not_found' ELSE 'applied' END AS verdict,
  (CASE WHEN x.target = 'completed' AND b.id IS NOT NULL THEN floor(b.total_price / 10000) ELSE 0 END)::BIGINT AS points
FROM x LEFT JOIN b ON b.id = x.booking_id
"""


def bookings_after_status_changes(t, verdicts: DataFrame) -> DataFrame:
    """Bookings with each one's last applied status and last explicit stylist change."""
    applied = verdicts.filter(F.col("verdict") == "applied")
    last_status = applied.groupBy("booking_id").agg(
        F.max_by("target", _order_key()).alias("_status"))
    last_stylist = applied.filter(F.col("sets_stylist")).groupBy("booking_id").agg(
        F.max_by(F.struct(F.col("new_stylist").alias("v")), _order_key()).alias("_sty"))
    b = t.bookings.join(last_status.withColumnRenamed("booking_id", "id"), "id", "left").join(
        last_stylist.withColumnRenamed("booking_id", "id"), "id", "left")
    return b.withColumn("status", F.coalesce("_status", "status")).withColumn(
        "stylist_id", F.when(F.col("_sty").isNotNull(), F.col("_sty.v")).otherwise(F.col("stylist_id"))
    ).drop("_status", "_sty")


# ------------------------------------------------------------- cancellations
def cancellation_verdicts(t) -> DataFrame:
    """Verdict of each customer cancellation request, in arrival order.

    Only 'cancelled' is written, and a cancelled booking is never
    cancellable again, so per booking the first owner request wins when the
    stored status is pending or confirmed, and every later one fails.  That
    is one ``min_by`` per booking rather than a sequential scan.
    """
    v = body_variant("body")
    reqs = route(t, "PUT", CANCEL_PATH)
    x = reqs.select("request_id", "ts", "user_id",
                    digits_to_long(path_part(CANCEL_PATH)).alias("booking_id"),
                    string_field(v, "cancellation_reason").alias("_reason"))
    x = x.join(first_profiles(t), "user_id", "left")
    b = t.bookings.select(F.col("id").alias("booking_id"), F.col("customer_id").alias("_owner"),
                          F.col("status").alias("_status"))
    x = x.join(b, "booking_id", "left")
    owns = F.col("customer_id").isNotNull() & (F.col("_owner") == F.col("customer_id"))
    x = x.withColumn("_owns", F.coalesce(owns, F.lit(False)))
    first = (x.filter(F.col("_owns")).groupBy("booking_id")
             .agg(F.min_by("request_id", _order_key()).alias("_first")))
    x = x.join(first, "booking_id", "left")
    cancellable = F.coalesce(F.col("_status").isin("pending", "confirmed"), F.lit(False))
    verdict = (F.when(F.col("customer_id").isNull(), "no_profile")
               .when(~F.col("_owns"), "not_found")
               .when(cancellable & (F.col("request_id") == F.col("_first")), "cancelled")
               .otherwise("not_cancellable"))
    x = x.withColumn("verdict", verdict)
    reason = F.when(F.col("verdict") == "cancelled",
                    F.when(F.length("_reason") > 0, F.col("_reason")).otherwise(DEFAULT_CANCEL_REASON))
    return x.withColumn("reason", reason)


def cancel_bookings(spark: SparkSession, source) -> DataFrame:
    """Verdict and reason of each customer cancellation request."""
    t = tables(spark, source)
    return cancellation_verdicts(t).select("request_id", "booking_id", "verdict", "reason")


def bookings_after_cancellations(t, verdicts: DataFrame) -> DataFrame:
    done = verdicts.filter(F.col("verdict") == "cancelled").select(
        F.col("booking_id").alias("id"), F.col("reason").alias("_reason"), F.col("ts").alias("_ts"))
    b = t.bookings.join(done, "id", "left")
    hit = F.col("_reason").isNotNull()
    return (b.withColumn("status", F.when(hit, F.lit("cancelled")).otherwise(F.col("status")))
            .withColumn("cancellation_reason", F.when(hit, F.col("_reason"))
                        .otherwise(F.col("cancellation_reason")))
            .withColumn("updated_at", F.when(hit, F.col("_ts")).otherwise(F.col("updated_at")))
            .drop("_reason", "_ts"))


# ------------------------------------------------------------------ signups
def signup_verdicts(t) -> DataFrame:
    """Verdict of each signup: invalid, role_not_allowed, email_taken or registered.

    The first acceptable request per email (by arrival) registers; any
    later one, or one whose email an existing user holds, is taken.
    """
    v = body_variant("body")
    reqs = signup_requests(t)
    bad = signup_failures(t).select("request_id").distinct().withColumn("_invalid", F.lit(True))
    role_t = field_type(v, "role")
    role = string_field(v, "role")
    role_given = role_t.isNotNull() & (role_t != "VOID") & ~F.coalesce(role == "", F.lit(False))
    x = reqs.select("request_id", "ts", "body",
                    F.lower(string_field(v, "email")).alias("email"),
                    (role_given & ~F.coalesce(role == "customer", F.lit(False))).alias("_bad_role"))
    x = x.join(bad, "request_id", "left")
    taken = t.clean("users").select(F.lower(F.trim(F.col("email"))).alias("email")).distinct() \
        .withColumn("_taken", F.lit(True))
    x = x.join(taken, "email", "left")
    open_ = F.col("_invalid").isNull() & ~F.col("_bad_role") & F.col("_taken").isNull()
    first = (x.filter(open_).groupBy("email")
             .agg(F.min_by("request_id", _order_key()).alias("_first")))
    x = x.join(first, "email", "left")
    verdict = (F.when(F.col("_invalid"), "invalid")
               .when(F.col("_bad_role"), "role_not_allowed")
               .when(F.col("_taken") | (F.col("request_id") != F.col("_first")), "email_taken")
               .otherwise("registered"))
    return x.withColumn("verdict", verdict)


def register_customers(spark: SparkSession, source) -> DataFrame:
    """Verdict of each signup request, with its lower-cased email."""
    t = tables(spark, source)
    return signup_verdicts(t).select("request_id", "email", "verdict")


def registered_rows(t, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new users, their bronze zero-point profiles) for registered signups.

    Ids are max(id) + request_id, so a rerun yields the same rows.
    """
    v = body_variant("body")
    ok = verdicts.filter(F.col("verdict") == "registered")
    top_u = t.clean("users").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_tu"))
    top_c = t.clean("customers").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_tc"))
    x = ok.crossJoin(top_u).crossJoin(top_c)

    def opt(key):
        s = string_field(v, key)
        return F.when(F.length(s) > 0, s)

    users = x.select((F.col("_tu") + F.col("request_id")).alias("id"), F.lit("customer").alias("role"),
                     "email", js_trim(string_field(v, "full_name")).alias("name"),
                     js_trim(string_field(v, "phone")).alias("phone"),
                     F.lit(None).cast("string").alias("avatar"), F.lit(True).alias("is_active"),
                     F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    gender = opt("gender")
    profiles = x.select((F.col("_tc") + F.col("request_id")).alias("id"),
                        (F.col("_tu") + F.col("request_id")).alias("user_id"),
                        opt("address").alias("address"), F.lit(0).cast("bigint").alias("loyalty_points"),
                        F.lit("bronze").alias("membership_tier"),
                        F.try_to_date(opt("date_of_birth"), "yyyy-MM-dd").alias("date_of_birth"),
                        gender.alias("gender"), F.lit(None).cast("string").alias("preferences"),
                        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return users, profiles


# ---------------------------------------------------------------- profiles
def _text_value(v: Column, key: str) -> Column:
    """A body value as text: strings as sent, other JSON values as JSON text."""
    t = field_type(v, key)
    return F.when(t == "STRING", string_field(v, key)).when(
        t.isNotNull() & (t != "VOID"), F.to_json(F.try_variant_get(v, f"$.{key}", "variant")))


def profile_edits(t) -> DataFrame:
    """The latest valid profile edit per user, with typed fields."""
    v = body_variant("body")
    reqs = route(t, "PUT", PROFILE_PATH).filter(F.col("user_id").isNotNull())
    dob_t = field_type(v, "date_of_birth")
    dob = string_field(v, "date_of_birth")
    dob_date = F.when(dob.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(dob, "yyyy-MM-dd"))
    dob_ok = dob_t.isNull() | (dob == "") | dob_date.isNotNull()
    g_t = field_type(v, "gender")
    g = string_field(v, "gender")
    g_ok = g_t.isNull() | (g == "") | g.isin(*GENDERS)
    valid = is_object(v) & is_string(v, "name") & F.coalesce(dob_ok, F.lit(False)) \
        & F.coalesce(g_ok, F.lit(False))

    def opt(c):
        return F.when(F.length(c) > 0, c)

    x = reqs.filter(valid).select(
        "user_id", "ts", "request_id",
        string_field(v, "name").alias("name"), _text_value(v, "phone").alias("phone"),
        opt(_text_value(v, "address")).alias("address"), dob_date.alias("date_of_birth"),
        opt(g).alias("gender"), opt(_text_value(v, "preferences")).alias("preferences"))
    cols = ["name", "phone", "address", "date_of_birth", "gender", "preferences", "ts"]
    latest = x.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), _order_key()).alias("e"))
    return latest.select("user_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def upsert_profiles(spark: SparkSession, source) -> DataFrame:
    """The profile values each user ends with after this batch of edits."""
    t = tables(spark, source)
    return profile_edits(t).select("user_id", "name", "phone", "address", "date_of_birth",
                                   "gender", "preferences")


def profiles_after_edits(t, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users with new name and phone, customers with edited and inserted profiles)."""
    e = edits.select(F.col("user_id").alias("id"), F.col("name").alias("_n"),
                     F.col("phone").alias("_p"), F.col("ts").alias("_ts"))
    users = t.clean("users").join(e, "id", "left")
    hit = F.col("_ts").isNotNull()
    users = (users.withColumn("name", F.when(hit, F.col("_n")).otherwise(F.col("name")))
             .withColumn("phone", F.when(hit, F.col("_p")).otherwise(F.col("phone")))
             .withColumn("updated_at", F.when(hit, F.col("_ts")).otherwise(F.col("updated_at")))
             .drop("_n", "_p", "_ts"))
    f = edits.select("user_id", *[F.col(c).alias(f"_{c}") for c in
                                  ("address", "date_of_birth", "gender", "preferences", "ts")])
    c = t.clean("customers").join(f, "user_id", "left")
    hit = F.col("_ts").isNotNull()
    for col in ("address", "date_of_birth", "gender", "preferences"):
        c = c.withColumn(col, F.when(hit, F.col(f"_{col}")).otherwise(F.col(col)))
    c = c.withColumn("updated_at", F.when(hit, F.col("_ts")).otherwise(F.col("updated_at")))
    c = c.drop("_address", "_date_of_birth", "_gender", "_preferences", "_ts")
    top = t.clean("customers").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    missing = f.join(t.clean("customers").select("user_id"), "user_id", "left_anti").crossJoin(top)
    new = missing.select((F.col("_top") + F.col("user_id")).alias("id"), "user_id",
                         F.col("_address").alias("address"), F.lit(0).cast("bigint").alias("loyalty_points"),
                         F.lit("bronze").alias("membership_tier"),
                         F.col("_date_of_birth").alias("date_of_birth"), F.col("_gender").alias("gender"),
                         F.col("_preferences").alias("preferences"), F.col("_ts").alias("created_at"),
                         F.col("_ts").alias("updated_at"))
    return users, c.unionByName(new)


# ---------------------------------------------------------- service changes
def service_changes(t) -> DataFrame:
    """The admin service requests, typed: action, target id and new field values."""
    v = body_variant("body")
    m, p = F.col("method"), F.col("path")
    action = (F.when((m == "POST") & p.rlike(SERVICES_PATH), "create")
              .when((m == "PUT") & p.rlike(SERVICE_ID_PATH), "update")
              .when((m == "PATCH") & p.rlike(TOGGLE_PATH), "toggle")
              .when((m == "DELETE") & p.rlike(SERVICE_ID_PATH), "delete"))
    target = F.coalesce(digits_to_long(F.regexp_extract(p, SERVICE_ID_PATH, 1)),
                        digits_to_long(F.regexp_extract(p, TOGGLE_PATH, 1)))
    x = t.where("api_requests", action.isNotNull()).withColumn("action", action)
    failures = (_failures(x.filter(F.col("action").isin("create", "update")),
                          service_rules(F.col("_v")))
                .select("request_id").distinct().withColumn("_invalid", F.lit(True)))
    f = service_fields(v)
    is_active_t = field_type(v, "is_active")
    x = x.select("request_id", "ts", "action", target.alias("target"),
                 f["name"].alias("name"), _text_value(v, "description").alias("description"),
                 F.col("body"), f["category_id"].alias("category_id"),
                 f["duration"].try_cast("int").alias("duration"),
                 f["price"].alias("_price_d"),
                 F.when(is_active_t == "BOOLEAN", F.try_variant_get(v, "$.is_active", "boolean"))
                 .alias("is_active"), is_active_t.alias("_active_t"))
    x = x.withColumn("price", number_or_numeric(v, "price", "decimal(10,2)"))
    cats = t.clean("service_categories").select(F.col("id").alias("category_id"),
                                                F.lit(True).alias("_cat"))
    x = x.join(failures, "request_id", "left").join(cats, "category_id", "left")
    ok_body = F.col("_invalid").isNull() & F.col("_cat").isNotNull()
    return x.withColumn("_body_ok", F.when(F.col("action").isin("create", "update"), ok_body)
                        .otherwise(F.lit(True))).drop("body")


def services_after_changes(t) -> tuple[DataFrame, DataFrame]:
    """(services at the end of the batch, ids of deleted services).

    Created ids are max(services.id) + 1, + 2, ... in arrival order.  A
    service exists from the start (stored) or from its create; the first
    applicable delete ends it, and every request on an id outside its
    lifetime changes nothing.  The last applied update sets the fields;
    toggles after it flip is_active by parity.  All of this is per-id
    aggregates over the request batch.
    """
    from chairside.sources.store import work_root
    work_root(t.spark)
    # The typed requests feed a dozen branches below; a reliable checkpoint
    # parses them once and cuts the lineage every branch would replay.
    ch = service_changes(t).checkpoint()
    order = [F.col("ts").asc(), F.col("request_id").asc()]
    creates = ch.filter((F.col("action") == "create") & F.col("_body_ok"))
    from chairside.operators.paging import positions_within
    top = t.clean("services").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    creates = positions_within(creates, [], order, position="_n").crossJoin(top).withColumn(
        "target", F.col("_top") + F.col("_n")).drop("_n", "_top").checkpoint()
    stored = t.clean("services").select(F.col("id").alias("target"), F.lit(True).alias("_stored"))
    born = creates.select("target", F.struct("ts", "request_id").alias("_born"))
    others = ch.filter(F.col("action") != "create")
    life = (others.join(stored, "target", "left").join(born, "target", "left")
            .filter(F.col("_stored").isNotNull()
                    | (F.col("_born").isNotNull() & (F.struct("ts", "request_id") > F.col("_born")))))
    # The first valid delete within the lifetime ends it.
    dead = (life.filter(F.col("action") == "delete").groupBy("target")
            .agg(F.min(F.struct("ts", "request_id")).alias("_dead")))
    live = life.join(dead, "target", "left").filter(
        F.col("_dead").isNull() | (F.struct("ts", "request_id") <= F.col("_dead")))
    updates = live.filter((F.col("action") == "update") & F.col("_body_ok"))
    fields = ["name", "description", "price", "duration", "category_id", "is_active"]
    last_set = (updates.unionByName(creates.withColumn("_stored", F.lit(None).cast("boolean"))
                                    .withColumn("_born", F.lit(None).cast(born.schema["_born"].dataType))
                                    .withColumn("_dead", F.lit(None).cast(dead.schema["_dead"].dataType))
                                    .withColumn("is_active", F.lit(True)),
                                    allowMissingColumns=True)
                .groupBy("target").agg(F.max_by(F.struct(*fields, F.struct("ts", "request_id").alias("at")),
                                                F.struct("ts", "request_id")).alias("_set")))
    toggles = live.filter(F.col("action") == "toggle").join(last_set, "target", "left").filter(
        F.col("_set").isNull() | (F.struct("ts", "request_id") > F.col("_set.at")))
    flips = toggles.groupBy("target").agg(F.count(F.lit(1)).alias("_flips"))
    base = t.clean("services").select(F.col("id").alias("target"), *fields)
    base = base.unionByName(creates.select("target", *[F.lit(None).cast(base.schema[c].dataType).alias(c)
                                                       for c in fields]))
    out = (base.join(last_set, "target", "left").join(flips, "target", "left")
           .join(dead.select("target", F.lit(True).alias("_gone")), "target", "left")
           .filter(F.col("_gone").isNull()))
    for c in fields:
        out = out.withColumn(c, F.when(F.col("_set").isNotNull(), F.col(f"_set.{c}")).otherwise(F.col(c)))
    odd = (zero_if_null("_flips") % 2) == 1
    out = out.withColumn("is_active", F.when(odd, ~F.col("is_active")).otherwise(F.col("is_active")))
    result = out.select(F.col("target").alias("id"), "name", F.col("price").cast("decimal(10,2)"),
                        F.col("duration").cast("int"), F.col("category_id").cast("bigint"),
                        "is_active", "description")
    return result, dead.select(F.col("target").alias("id"))


def apply_service_changes(spark: SparkSession, source) -> DataFrame:
    """The service catalog after the admin create, update, toggle and delete requests."""
    t = tables(spark, source)
    services, _ = services_after_changes(t)
    return services.select("id", "name", "price", "duration", "category_id", "is_active")


# JSON types of DuckDB's json_type that count as integers, and the white
# space JavaScript's trim removes, as RE2 classes.
_INT_TYPES = "('BIGINT', 'UBIGINT')"
_JS_WS = r"[\s\x{0B}\p{Zs}\x{FEFF}\x{2028}\x{2029}]"

VALIDATE_BOOKING_REQUESTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/bookings'
), x AS (
  SELECT request_id, coalesce(json_type(j) = 'OBJECT', false) AS ok, j AS body
  FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS j FROM r)
), f AS (
  SELECT request_id, 'body' AS field, 'Invalid JSON' AS message FROM x WHERE NOT ok
  UNION ALL
  SELECT request_id, 'booking_date', 'Valid booking date is required' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.booking_date') = 'VARCHAR'
    AND regexp_matches(json_extract_string(body, '$.booking_date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2}$')
    AND try_strptime(replace(json_extract_string(body, '$.booking_date'), '/', '-'), '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL
  SELECT request_id, 'booking_time', 'Valid time format required (HH:MM)' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.booking_time') = 'VARCHAR'
    AND regexp_matches(json_extract_string(body, '$.booking_time'), '^([01]?[0-9]|2[0-3]):[0-5][0-9]$'), false)
  UNION ALL
  SELECT request_id, 'service_ids', 'At least one service is required' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.service_ids') = 'ARRAY' AND json_array_length(body, '$.service_ids') > 0, false)
)
SELECT request_id, field, message FROM f
"""

VALIDATE_SIGNUPS_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/auth/register'
), x AS (
  SELECT request_id, coalesce(json_type(j) = 'OBJECT', false) AS ok, j AS body
  FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS j FROM r)
), f AS (
  SELECT request_id, 'body' AS field, 'Invalid JSON' AS message FROM x WHERE NOT ok
  UNION ALL
  SELECT request_id, 'email', 'Valid email is required' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.email') = 'VARCHAR'
    AND regexp_matches(json_extract_string(body, '$.email'), '^[^@ \t\n\x0B\f\r]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$'), false)
  UNION ALL
  SELECT request_id, 'password', 'Password must be at least 6 characters' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.password') = 'VARCHAR' AND length(json_extract_string(body, '$.password')) >= 6, false)
  UNION ALL
  SELECT request_id, 'full_name', 'Full name is required' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.full_name') = 'VARCHAR'
    AND regexp_replace(json_extract_string(body, '$.full_name'), '^""" + _JS_WS + r"""+|""" + _JS_WS + r"""+$', '', 'g') <> '', false)
  UNION ALL
  SELECT request_id, 'phone', 'Phone number is required' FROM x WHERE ok AND NOT coalesce(
    json_type(body, '$.phone') = 'VARCHAR'
    AND regexp_replace(json_extract_string(body, '$.phone'), '^""" + _JS_WS + r"""+|""" + _JS_WS + r"""+$', '', 'g') <> '', false)
)
SELECT request_id, field, message FROM f
"""

QUOTE_BOOKINGS_SQL = r"""
WITH r AS (
  SELECT request_id, j AS body FROM (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
    WHERE method = 'POST' AND path = '/api/bookings')
  WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.service_ids') = 'ARRAY', false)
), items AS (
  SELECT request_id, unnest(json_extract(body, '$.service_ids[*]')) AS item FROM r
), ids AS (
  SELECT DISTINCT request_id, CASE
    WHEN json_type(item) IN """ + _INT_TYPES + r""" THEN TRY_CAST(item::VARCHAR AS BIGINT)
    WHEN json_type(item) = 'VARCHAR' AND regexp_matches(item ->> '$', '^[0-9]+$') THEN TRY_CAST(item ->> '$' AS BIGINT)
  END AS service_id FROM items
), m AS (
  SELECT ids.request_id, count(*) AS matched, sum(s.price) AS price, sum(s.duration) AS minutes
  FROM ids JOIN services s ON s.id = ids.service_id AND s.is_active GROUP BY 1
), t AS (
  SELECT request_id, CASE WHEN json_type(body, '$.booking_time') = 'VARCHAR'
      AND regexp_matches(json_extract_string(body, '$.booking_time'), '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
    THEN CAST(split_part(json_extract_string(body, '$.booking_time'), ':', 1) AS INTEGER) * 3600
       + CAST(split_part(json_extract_string(body, '$.booking_time'), ':', 2) AS INTEGER) * 60 END AS start
  FROM r
)
SELECT t.request_id, coalesce(m.matched, 0)::INTEGER AS matched, m.price::DECIMAL(20,2) AS total_price,
  m.minutes::BIGINT AS total_minutes, ((t.start + 60 * m.minutes) % 86400)::INTEGER AS end_time,
  coalesce(m.matched, 0) > 0 AS quoted
FROM t LEFT JOIN m ON m.request_id = t.request_id
"""


# ------------------------------------------------------------ proposed times
def check_proposed_times(spark: SparkSession, source) -> DataFrame:
    """For each new-booking request that names a stylist, the stored bookings its time would clash with.

    Only requests with a known service, a real date and time, and a stylist id
    are checked.  A visit may run past midnight; back-to-back visits don't clash.
    Visits meet in the half hours they share on one stylist's day.
    """
    t = tables(spark, source)
    reqs = parsed_booking_requests(t).filter(
        F.col("service_ids").isNotNull() & F.col("booking_date").isNotNull() & F.col("start").isNotNull()
        & (F.col("sid") > 0))
    visits = reqs.select("request_id", F.col("sid").alias("stylist_id"), "booking_date", "start").join(
        _quote(t, reqs).select("request_id", "total_minutes"), "request_id").withColumn(
        "end", F.col("start") + 60 * F.col("total_minutes"))
    stored = t.where("bookings", F.col("stylist_id").isNotNull() & F.col("end_time").isNotNull()
                     & status_filter("pending", "confirmed")).select(
        "id", "stylist_id", "booking_date", F.col("booking_time").alias("s"),
        F.when(F.col("end_time") <= F.col("booking_time"), F.col("end_time") + SECONDS_PER_DAY)
        .otherwise(F.col("end_time")).alias("e"))
    # No stored visit lasts beyond the next day, so later half hours hold none.
    covered = interval_bins(F.col("start"), F.least("end", F.lit(2 * SECONDS_PER_DAY)))
    met = visits.withColumn("_bin", F.explode(covered)).join(
        stored.withColumn("_bin", F.explode(interval_bins(F.col("s"), F.col("e")))),
        ["stylist_id", "booking_date", "_bin"]).filter((F.col("start") < F.col("e")) & (F.col("s") < F.col("end")))
    clashes = met.groupBy("request_id").agg(F.sort_array(F.collect_set("id")).alias("clashes"))
    return visits.join(clashes, "request_id", "left").select(
        "request_id", "stylist_id", F.coalesce("clashes", F.array().cast("array<bigint>")).alias("clashes"),
        F.col("clashes").isNull().alias("is_free"))
