"""Parsing the landed message lake and loading it idempotently into the raw message table.

A lake file is one row (file_path, scrape_date, written_at, body). The body is parsed once into a
Variant; every element is typed inside that row with higher-order functions, so the whole-file
verdict (accept or reject) needs no shuffle. Only accepted records are exploded, and only the
deduplication on (message_id, channel_name) shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_SUFFIX = ".json"

# Rejection reasons, in the order they are tested.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"

RECORD_COLUMNS = ("message_id", "channel_name", "message_date", "message_text", "has_media", "image_path", "views",
                  "forwards")

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPE = r"^(FLOAT|DOUBLE|DECIMAL.*)$"


def json_lake_files(lake_files: DataFrame) -> DataFrame:
    """Lake files a load reads: paths ending in '.json' (case-sensitive); '.json.tmp' leftovers are ignored."""
    return lake_files.where(F.col("file_path").endswith(JSON_SUFFIX))


def _field(rec: Column, name: str) -> Column:
    """The value under a key as a variant: SQL NULL when the key is missing, a variant null when null."""
    return F.variant_get(rec, f"$.{name}", "variant")


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _integer_ok(v: Column, sql_type: str) -> Column:
    """A present value is an integer in range: a JSON integer, or a number with an integral value."""
    t = F.schema_of_variant(v)
    typed = F.try_variant_get(v, "$", sql_type)
    integral = t.rlike(_INTEGER_TYPE) | (t.rlike(_NUMBER_TYPE)
                                         & (typed.cast("double") == F.try_variant_get(v, "$", "double")))
    return ~_present(v) | (integral & typed.isNotNull())


_USUAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$"
_ISO_TIME = (r"^\d{4}(-?)\d\d\1\d\d([T ]\d\d(:?\d\d(:?\d\d([.,]\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$")


def iso_timestamp(text: Column) -> Column:
    """An ISO 8601 date or date and time as a timestamp, in extended or basic form, with or without minutes and seconds;
    NULL for any other text.

    The form is checked first, because a cast alone also takes a bare time of day or the name of a time zone. Texts in the
    usual form are cast as they are; only others are brought into it.
    """
    plain = F.regexp_replace(F.replace(text, F.lit(","), F.lit(".")), r"^(\d{4})-?(\d\d)-?(\d\d)", "$1-$2-$3")
    plain = F.regexp_replace(plain, r"([T ]\d\d):?(\d\d)", "$1:$2")
    plain = F.regexp_replace(plain, r"([T ]\d\d:\d\d):?(\d\d)", "$1:$2")
    plain = F.regexp_replace(plain, r"([T ]\d\d)(?=[Z+-]|$)", "$1:00")
    plain = F.regexp_replace(plain, r"([T ]\d\d:\d\d)(?=[Z+-]|$)", "$1:00")
    plain = F.regexp_replace(plain, r"([T ].*[+-]\d\d):?(\d\d)$", "$1:$2")
    plain = F.regexp_replace(plain, r"([T ].*[+-]\d\d)$", "$1:00")
    return F.when(text.rlike(_USUAL_TIME), text.try_cast("timestamp")).when(text.rlike(_ISO_TIME), plain.try_cast("timestamp"))


def _element_checks(rec: Column):
    """(is_object, bad) for one lake element.

    A present non-null value that fails its type marks the element bad: message_id and the counts
    must be integers in range, has_media a boolean, message_date an ISO 8601 timestamp.
    """
    is_object = F.coalesce(F.schema_of_variant(rec).startswith("OBJECT"), F.lit(False))
    media = _field(rec, "has_media")
    date = _field(rec, "message_date")
    ok = (_integer_ok(_field(rec, "message_id"), "bigint")
          & _integer_ok(_field(rec, "views"), "int")
          & _integer_ok(_field(rec, "forwards"), "int")
          & (~_present(media) | (F.schema_of_variant(media) == "BOOLEAN"))
          & (~_present(date) | ((F.schema_of_variant(date) == "STRING")
                                & iso_timestamp(F.try_variant_get(date, "$", "string")).isNotNull())))
    return is_object, is_object & ~ok


def _file_verdict(elements: Column) -> Column:
    """The reason a file with these elements is rejected, in one pass: 'not_object' wins over 'bad_value'."""
    def step(acc, e):
        is_object, bad = _element_checks(e)
        return (F.when(acc == F.lit(NOT_OBJECT), acc)
                .when(~is_object, F.lit(NOT_OBJECT))
                .when(bad, F.lit(BAD_VALUE))
                .otherwise(acc))
    return F.aggregate(elements, F.lit(None).cast("string"), step)


def typed_lake_files(lake_files: DataFrame) -> DataFrame:
    """One row per '.json' lake file: its parsed elements, their count and the file's verdict.

    Columns: file_path, scrape_date, written_at, elements (array of variants; NULL when the body is not
    an array or object), n_records, reason (NULL for an accepted file, else the first of
    'invalid_json', 'not_object', 'bad_value' that applies). The body is parsed once and the verdict computed inside the file's row, so accepting or
    rejecting whole files needs no shuffle.
    """
    lake_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON; the last value counts
    files = json_lake_files(lake_files)
    # Inside a wrapper the parser must reach the end of the body: text after the first value, or a second value,
    # makes the whole invalid or gives more than one part. Each element is a value of its own, so no file is too large.
    head = F.regexp_extract(F.col("body"), r"^[ \t\n\r]*(.)", 1)
    inner = F.when(head == "[", F.col("body")).otherwise(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    whole = F.from_json(F.concat(F.lit('{"a":['), inner, F.lit("]}")), "a array<array<variant>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parts = files.select("file_path", "scrape_date", "written_at", head.alias("head"), whole["a"].alias("parts"))
    one = (F.size("parts") == 1) & ((F.col("head") == "[") | (F.size(F.get("parts", F.lit(0))) == 1))
    parsed = parts.select("file_path", "scrape_date", "written_at", "head", F.when(one, F.get("parts", F.lit(0))).alias("values")) \
        .select("file_path", "scrape_date", "written_at", F.col("values").isNull().alias("broken"),
                F.when(F.col("head").isin("[", "{"), F.col("values")).alias("elements"))
    reason = (F.when(F.col("elements").isNull(), F.when(F.col("broken"), F.lit(INVALID_JSON)).otherwise(F.lit(NOT_OBJECT)))
              .otherwise(_file_verdict(F.col("elements"))))
    return parsed.select("file_path", "scrape_date", "written_at", "elements",
                         F.coalesce(F.size("elements"), F.lit(0)).cast("long").alias("n_records"),
                         reason.alias("reason"))


def rejected_files(typed_files: DataFrame) -> DataFrame:
    """Files a load rejects whole, with the reason.

    The reason is emitted by a generator gated on the verdict rather than by a filter, so the
    verdict is not re-derived (and the file re-parsed) for the filter.
    """
    gate = F.when(F.col("reason").isNotNull(), F.array(F.col("reason")))
    return typed_files.select("file_path", F.explode(gate).alias("reason"))


def accepted_file_sizes(typed_files: DataFrame) -> DataFrame:
    """(file_path, records) of accepted files, gated like `rejected_files`."""
    gate = F.when(F.col("reason").isNull(), F.array(F.col("n_records")))
    return typed_files.select("file_path", F.explode(gate).alias("records"))


def typed_record_columns(rec: Column) -> list:
    """The message record typed from one element (valid elements only; others get NULLs).

    Missing has_media becomes false and missing views or forwards 0; explicit nulls stay NULL.
    Offsets of message_date convert to UTC; a time without offset is UTC.
    """
    is_object, bad = _element_checks(rec)
    valid = is_object & ~bad
    media = _field(rec, "has_media")
    views = _field(rec, "views")
    forwards = _field(rec, "forwards")
    cols = {
        "message_id": F.try_variant_get(rec, "$.message_id", "bigint"),
        "channel_name": F.try_variant_get(rec, "$.channel_name", "string"),
        "message_date": iso_timestamp(F.try_variant_get(rec, "$.message_date", "string")),
        "message_text": F.try_variant_get(rec, "$.message_text", "string"),
        "has_media": F.when(media.isNull(), F.lit(False)).otherwise(F.try_variant_get(media, "$", "boolean")),
        "image_path": F.try_variant_get(rec, "$.image_path", "string"),
        "views": F.when(views.isNull(), F.lit(0)).otherwise(F.try_variant_get(views, "$", "int")),
        "forwards": F.when(forwards.isNull(), F.lit(0)).otherwise(F.try_variant_get(forwards, "$", "int")),
    }
    out = [F.when(valid, cols[c]).alias(c) for c in RECORD_COLUMNS]
    out.append(F.when(valid, F.to_json(rec)).alias("raw_json"))
    out.append(valid.alias("is_valid"))
    return out


def lake_records(typed_files: DataFrame, accepted_only: bool = False) -> DataFrame:
    """One row per element of an array body or per object body, position 0-based, text untrimmed.

    An element that is not an object or holds a value failing its type has NULL typed fields and
    is_valid false. With accepted_only, elements of rejected files are not generated at all (the
    verdict gates the generator, so the file's JSON is parsed once).
    """
    elements = F.col("elements")
    if accepted_only:
        elements = F.when(F.col("reason").isNull(), elements)
    exploded = typed_files.select(
        F.col("file_path").alias("source_file"), "scrape_date", "written_at",
        F.posexplode(elements).alias("source_pos", "r"))
    return exploded.select("source_file", F.col("source_pos").cast("int").alias("source_pos"), "scrape_date",
                           "written_at", *typed_record_columns(F.col("r")))


def parsed_rows(typed_files: DataFrame) -> DataFrame:
    """One row per record of an accepted file; a rejected or empty file has one row without a position.

    Stored once, these rows give a load both its records and the verdict on each file, so no body is parsed twice.
    """
    elements = F.when(F.col("reason").isNull(), F.col("elements"))
    rows = typed_files.select(F.col("file_path").alias("source_file"), "scrape_date", "written_at", "n_records",
                              "reason", F.posexplode_outer(elements).alias("source_pos", "r"))
    return rows.select("source_file", F.col("source_pos").cast("int").alias("source_pos"), "scrape_date",
                       "written_at", "n_records", "reason", *typed_record_columns(F.col("r")))


def parsed_records(parsed: DataFrame) -> DataFrame:
    """The records among `parsed_rows`."""
    return parsed.where(F.col("source_pos").isNotNull()).drop("n_records", "reason")


def parsed_files(parsed: DataFrame) -> DataFrame:
    """(file_path, n_records, reason) of every file among `parsed_rows`, from its first row."""
    first = F.coalesce(F.col("source_pos"), F.lit(0)) == 0
    return parsed.where(first).select(F.col("source_file").alias("file_path"), "n_records", "reason")


def first_landings(records: DataFrame, order_cols=("source_file", "source_pos")) -> DataFrame:
    """Keep, per non-null (message_id, channel_name), only the record earliest in `order_cols`.

    Records with a NULL id or channel never conflict: they are grouped by their own position, so
    all are kept, in the same single aggregation (one scan, one shuffle). The winner is chosen with
    `min_by`, which aggregates partially before the shuffle, so a key landed very many times costs
    one row per input partition rather than one hot reducer. Id and channel are taken from the grouping
    keys, so a later filter on them is applied before the shuffle.
    """
    keyed = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
    keys = ("message_id", "channel_name")
    payload = F.struct(*[F.col(c) for c in records.columns if c not in keys])
    order = F.struct(*[F.col(c) for c in order_cols])
    own = [F.when(~keyed, F.col(c)).alias(f"_own_{i}") for i, c in enumerate(order_cols)]
    return (records.groupBy(F.col("message_id"), F.col("channel_name"), *own)
            .agg(F.min_by(payload, order).alias("w"))
            .select(*[F.col(c) if c in keys else F.col(f"w.{c}") for c in records.columns]))


VERSION_COLUMNS = (*RECORD_COLUMNS, "source_file", "source_pos", "landed_at")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per (message_id, channel_name) the record that landed last, whole; records without a key are left out.

    `versions` has VERSION_COLUMNS. The file written last counts, then the larger path, then the larger position.
    `max_by` aggregates before the shuffle, so a message landed very many times makes no hot task.
    """
    keys = ["message_id", "channel_name"]
    rest = [c for c in VERSION_COLUMNS if c not in keys]
    return (versions.where(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()).groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct("landed_at", "source_file", "source_pos")).alias("newest"))
            .select(*[F.col(c) if c in keys else F.col(f"newest.{c}") for c in VERSION_COLUMNS]))


def new_messages(incoming: DataFrame, existing_keys: DataFrame | None,
                 order_cols=("source_file", "source_pos")) -> DataFrame:
    """Incoming records an idempotent load inserts: stored rows win, then the first incoming row.

    `existing_keys` holds (message_id, channel_name) of the table as stored. Records with a NULL id
    or channel never conflict and are always inserted.
    """
    firsts = first_landings(incoming, order_cols)
    if existing_keys is None:
        return firsts
    keyed = F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
    stored = existing_keys.select("message_id", "channel_name").where(keyed)
    # NULL-key records bypass the join: they cannot match, and all of them would hash to one partition.
    return (firsts.where(keyed).join(stored, ["message_id", "channel_name"], "left_anti")
            .unionByName(firsts.where(~keyed)))


RAW_MESSAGE_COLUMNS = ("message_id", "channel_name", "message_date", "message_text", "has_media", "image_path",
                       "views", "forwards", "raw_json", "source_file", "source_pos", "loaded_at")


def raw_message_rows(inserted: DataFrame, loaded_at, more=()) -> DataFrame:
    """Shape inserted records as raw message rows stamped with `loaded_at`, and the columns `more`; missing ones are left out."""
    cols = [c for c in RAW_MESSAGE_COLUMNS if c in inserted.columns and c != "loaded_at"]
    return inserted.select(*cols, F.lit(loaded_at).cast("timestamp").alias("loaded_at"), *more)


def load_report(typed_files: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per accepted file: records, inserted and skipped; plus a total row (file_path NULL) with rejected_files.

    Record counts come from each file's own row; inserted counts aggregate per file (partial
    aggregation keeps the shuffle to one row per file and partition). The total row is one more
    aggregate over the file rows and one marker row per rejected file.
    """
    accepted = accepted_file_sizes(typed_files)
    per_file_inserted = inserted.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("inserted"))
    files = (accepted.join(per_file_inserted, "file_path", "left")
             .select("file_path", "records", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))
             .withColumn("skipped", F.col("records") - F.col("inserted"))
             .withColumn("rejected_files", F.lit(0).cast("long")))
    rejected = rejected_files(typed_files).select(
        "file_path", *[F.lit(0).cast("long").alias(c) for c in ("records", "inserted", "skipped")],
        F.lit(1).cast("long").alias("rejected_files"))
    totals = files.unionByName(rejected).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("records", "inserted", "skipped", "rejected_files")])
    totals = totals.select(F.lit(None).cast("string").alias("file_path"), "*")
    return files.unionByName(totals)
