"""Batches of create, replace and delete requests against plans and company documents.

Outcome of a request, first that applies: 'invalid' when several requests of
one batch target the same record; 'not_found' for a replace or delete of an
absent record; 'invalid' for a create or replace whose payload is not one
JSON object of the document schema passing validation, or names another id;
'duplicate_id' for a create of a present record; else 'applied'.

Whether a record is present only changes on a valid create (present
afterwards, whether applied or a duplicate) and on a delete (absent
afterwards, whether applied or not found).  Presence before a request is
therefore the last such request before it, or the stored state: a window
over each record's requests, with no sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.json_text import is_object, single_value
from tallyspark import schemas
from tallyspark.operators import terms

INTEGERS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# A tier bound is a number or the text 'unlimited'.
NUMBER_OR_TEXT = {"up_to_num_actions"}


def conforms_sql(root: str, dtype: T.DataType, path: str = "$", name: str | None = None, depth: int = 0) -> str:
    """SQL predicate: the JSON value at ``path`` of VARIANT ``root`` has the JSON type of ``dtype``.

    Missing and null values always conform (required fields are checked by
    the validation rules).  A string where a number belongs fails; unknown
    object fields are ignored.  Every value is read from ``root`` by its full
    path, which keeps the predicate small however deep the schema.  It is
    generated as SQL text so that building it is one call, not one per node.
    """
    v = root if path == "$" else f"try_variant_get({root}, '{path}', 'variant')"
    t = f"schema_of_variant({v})"
    absent = f"({v} IS NULL OR {t} = 'VOID')"
    integer = f"{t} IN ({', '.join(repr(x) for x in INTEGERS)})"
    number = f"({integer} OR {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT'))"
    if isinstance(dtype, T.StructType):
        parts = [f"{t} LIKE 'OBJECT%'"]
        parts += [conforms_sql(root, f.dataType, f"{path}.{f.name}", f.name, depth) for f in dtype.fields]
        ok = "(" + " AND ".join(parts) + ")"
    elif isinstance(dtype, T.ArrayType):
        var = f"e{depth}"
        inner = conforms_sql(var, dtype.elementType, "$", None, depth + 1)
        ok = f"({t} LIKE 'ARRAY%' AND forall(try_variant_get({root}, '{path}', 'array<variant>'), {var} -> {inner}))"
    elif isinstance(dtype, T.MapType):
        var = f"e{depth}"
        inner = conforms_sql(var, dtype.valueType, "$", None, depth + 1)
        ok = (f"({t} LIKE 'OBJECT%' AND forall(map_values(try_variant_get({root}, '{path}', "
              f"'map<string,variant>')), {var} -> {inner}))")
    elif isinstance(dtype, T.StringType):
        ok = f"({t} = 'STRING' OR {number})" if name in NUMBER_OR_TEXT else f"{t} = 'STRING'"
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = f"({integer})"
    elif isinstance(dtype, T.DecimalType):
        ok = number
    elif isinstance(dtype, T.BooleanType):
        ok = f"{t} = 'BOOLEAN'"
    elif isinstance(dtype, T.DateType):
        text = f"try_variant_get({root}, '{path}', 'string')"
        ok = (f"({t} = 'STRING' AND {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
              f"AND try_to_date({text}, 'yyyy-MM-dd') IS NOT NULL)")
    else:
        ok = "true"
    return f"({absent} OR coalesce({ok}, false))"


def conforms(payload_col: str, dtype: T.DataType) -> F.Column:
    """Whether the JSON text in column ``payload_col`` conforms to ``dtype`` (see ``conforms_sql``)."""
    return F.expr(conforms_sql(f"try_parse_json({payload_col})", dtype))


def _payload_ok(target: str) -> F.Column:
    """Whether a request's payload is one valid document of its target, naming its own record."""
    if target == "plan":
        doc_type, own_id, doc = schemas.PLAN_DOCUMENT, "companyID", "plan_doc"
        rules_ok = F.size(terms.plan_violations(doc)) == 0
    else:
        doc_type, own_id, doc = schemas.COMPANIES, "company_id", "company_doc"
        rules_ok = F.size(terms.contract_violations(doc)) == 0
    typed = conforms("payload", doc_type)
    same_id = F.col(doc)[own_id].eqNullSafe(F.col("record_id"))
    return F.coalesce(is_object(single_value(F.col("payload"))) & typed & rules_ok & same_id, F.lit(False))


def evaluate_changes(changes: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """Every request with its outcome and whether its payload is valid."""
    stored = (plans.select(F.lit("plan").alias("target"), F.col("companyID").alias("record_id"))
              .unionByName(companies.select(F.lit("company").alias("target"), F.col("company_id").alias("record_id")))
              .where(F.col("record_id").isNotNull()).distinct().withColumn("stored", F.lit(True)))
    ch = changes.join(stored, ["target", "record_id"], "left")
    ch = (ch.withColumn("plan_doc", F.when(F.col("target") == "plan", F.from_json("payload", schemas.PLAN_DOCUMENT)))
            .withColumn("company_doc", F.when(F.col("target") == "company",
                                              F.from_json("payload", schemas.COMPANIES))))
    ch = ch.withColumn("payload_ok", F.when(F.col("target") == "plan", _payload_ok("plan"))
                       .when(F.col("target") == "company", _payload_ok("company")).otherwise(F.lit(False)))
    same_batch = Window.partitionBy("batch_id", "target", "record_id")
    ch = ch.withColumn("batch_clash", F.count(F.lit(1)).over(same_batch) > 1)
    op, ok, clash = F.col("op"), F.col("payload_ok"), F.col("batch_clash")
    presence = F.when(~clash & (op == "create") & ok, F.lit(True)).when(~clash & (op == "delete"), F.lit(False))
    before = Window.partitionBy("target", "record_id").orderBy("batch_id", "change_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    present = F.coalesce(F.last(presence, ignorenulls=True).over(before), F.col("stored"), F.lit(False))
    ch = ch.withColumn("present_before", present)
    outcome = (F.when(clash, F.lit("invalid"))
                .when(op.isin("replace", "delete") & ~F.col("present_before"), F.lit("not_found"))
                .when(op.isin("create", "replace") & ~ok, F.lit("invalid"))
                .when((op == "create") & F.col("present_before"), F.lit("duplicate_id"))
                .when(op.isin("create", "replace", "delete"), F.lit("applied"))
                .otherwise(F.lit("invalid")))
    return ch.withColumn("outcome", outcome).drop("plan_doc", "company_doc")


def apply_term_changes(changes: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """One outcome per change request."""
    ev = evaluate_changes(changes, plans, companies)
    return ev.select("change_id", "batch_id", "target", "op", "record_id", "outcome")


def _final_changes(evaluated: DataFrame, target: str) -> DataFrame:
    """Per changed record: last applied change, and whether it was (re)created since its last delete."""
    applied = evaluated.where((F.col("outcome") == "applied") & (F.col("target") == target))
    pos = F.struct("batch_id", "change_id")
    return (applied.groupBy("record_id")
            .agg(F.max_by(F.struct("op", "change_id", "payload"), pos).alias("last"),
                 F.max(F.when(F.col("op") == "delete", pos)).alias("last_delete"),
                 F.max(F.when(F.col("op") == "create", pos)).alias("last_create"))
            .withColumn("created", F.col("last_create").isNotNull()
                        & (F.col("last_delete").isNull() | (F.col("last_create") > F.col("last_delete")))))


def plans_after_changes(changes: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """The plan snapshot after every batch, as full documents with status and last change."""
    return plan_snapshot(evaluate_changes(changes, plans, companies), plans)


def plan_snapshot(evaluated: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans after the evaluated changes (see ``evaluate_changes``)."""
    final = _final_changes(evaluated, "plan")
    touched = final.select(F.col("record_id").alias("companyID"), "last", "created", "last_create")
    bounds = plans.agg(F.max("plan_idx").alias("m")).first()
    max_idx = bounds["m"] if bounds["m"] is not None else -1
    max_change = evaluated.agg(F.max("change_id").alias("m")).first()["m"] or 0
    doc_fields = [f.name for f in schemas.PLAN_FIELDS]
    untouched = (plans.join(touched.select("companyID"), "companyID", "left_anti")
                 .select("plan_idx", *doc_fields, F.lit("unchanged").alias("status"),
                         F.lit(None).cast("long").alias("last_change_id")))
    live = touched.where(F.col("last.op") != "delete")
    doc = F.from_json(F.col("last.payload"), schemas.PLAN_DOCUMENT)
    replaced = (live.where(~F.col("created")).join(plans.select("companyID", "plan_idx"), "companyID")
                .select("plan_idx", doc.alias("d"), F.lit("replaced").alias("status"),
                        F.col("last.change_id").alias("last_change_id")))
    new_idx = (F.lit(max_idx + 1) + F.col("last_create.batch_id") * F.lit(max_change + 1)
               + F.col("last_create.change_id"))
    created = live.where(F.col("created")).select(new_idx.cast("long").alias("plan_idx"), doc.alias("d"),
                                                  F.lit("created").alias("status"),
                                                  F.col("last.change_id").alias("last_change_id"))
    changed = replaced.unionByName(created).select("plan_idx", *[F.col(f"d.{c}").alias(c) for c in doc_fields],
                                                   "status", "last_change_id")
    return untouched.unionByName(changed)


def companies_after_changes(changes: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """The company-document snapshot after every batch, with status and last change."""
    return company_snapshot(evaluate_changes(changes, plans, companies), companies)


def company_snapshot(evaluated: DataFrame, companies: DataFrame) -> DataFrame:
    """Company documents after the evaluated changes (see ``evaluate_changes``)."""
    final = _final_changes(evaluated, "company")
    touched = final.select(F.col("record_id").alias("company_id"), "last", "created")
    doc_fields = [f.name for f in schemas.COMPANIES.fields]
    untouched = (companies.join(touched.select("company_id"), "company_id", "left_anti")
                 .select(*doc_fields, F.lit("unchanged").alias("status"),
                         F.lit(None).cast("long").alias("last_change_id")))
    live = touched.where(F.col("last.op") != "delete")
    doc = F.from_json(F.col("last.payload"), schemas.COMPANIES)
    changed = live.select(doc.alias("d"), F.when(F.col("created"), F.lit("created")).otherwise(F.lit("replaced"))
                          .alias("status"), F.col("last.change_id").alias("last_change_id"))
    changed = changed.select(*[F.col(f"d.{c}").alias(c) for c in doc_fields], "status", "last_change_id")
    return untouched.unionByName(changed)


def company_summary(snapshot: DataFrame) -> DataFrame:
    """Contract and rule counts of a company-document snapshot."""
    contracts = F.col("contract_configurations")

    def count(arr):
        # explicit NULL test: size(NULL) is -1 when ANSI mode is off
        return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))

    rules = F.aggregate(contracts, F.lit(0), lambda acc, c: acc + count(c["payment_rules"]))
    return snapshot.select("company_id", "company_name", "currency",
                           count(contracts).cast("int").alias("contract_count"),
                           F.coalesce(rules, F.lit(0)).cast("int").alias("rule_count"), "status", "last_change_id")


def plan_summary(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("plan_idx", "companyID", "companyname", "bqCompanyId", "currency", "minMonthlyCost",
                           "status", "last_change_id")
