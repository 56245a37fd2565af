"""Scoring transactions with an external risk scorer.

The scorer takes one 25-field record per transaction as a JSON request body and
answers with an HTTP status and a body. Two kinds of scorer are supported:

* a caller-supplied Python scorer, applied with ``mapInArrow`` so that each task
  builds one scorer (one client, one connection pool) and feeds it its records;
  a record whose call raises gets its error message, never a failed job;
* a reply log (a table of earlier calls), which scores by joining each record to
  the latest logged reply of its transaction.

Both give the same (TXN_ID, STATUS, BODY, ERROR) responses, which are then
parsed, routed and rendered with built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.replies import (
    NO_REPLY, OUTCOMES, as_first_element, has_label, outcome, reply_fields, reply_parses, reply_score, reply_text, report_text,
)
from ledgerlens.operators.joins import hot_keys_by_count, salted_join
from ledgerlens.sources.tables import ACCOUNT_KEY

TXN_FIELDS = [
    "ACCT_NBR", "CUST_ID", "TX_DATE", "TX_TIME", "DRCR", "TX_AMT", "PB_BAL", "OWN_TRANS_ACCT",
    "OWN_TRANS_ID", "CHANNEL_CODE", "TRN_CODE", "BRANCH_NO", "EMP_NO", "mb_check", "eb_check",
    "SAME_NUMBER_IP", "SAME_NUMBER_UUID", "DAY_OF_WEEK",
]
ACCOUNT_FIELDS = ["CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT"]
CUSTOMER_FIELDS = ["AUM_AMT", "DATE_OF_BIRTH", "YEARLYINCOMELEVEL", "CNTY_CD"]
RECORD_FIELDS = TXN_FIELDS + ACCOUNT_FIELDS + CUSTOMER_FIELDS
# Fields sent as JSON numbers; the other 21 are sent as JSON strings.
NUMBER_FIELDS = ("TX_AMT", "PB_BAL", "DAY_OF_WEEK", "AUM_AMT")

RESPONSE_SCHEMA = "TXN_ID bigint, STATUS int, BODY string, ERROR string"

# A scorer maps one JSON request body to (status, body); it may raise. It gets other values too if asked for.
Scorer = Callable[..., tuple[int, str]]


def build_records(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """TXN_ID and the 25 record fields per transaction.

    Transactions are left-joined with accounts on the exact (ACCT_NBR, CUST_ID)
    and with customers on the exact CUST_ID; null keys match nothing, repeated
    entity keys multiply rows, unmatched transactions keep null fields. An account
    or customer with a large share of the transactions is spread over several tasks,
    and so are null keys. A stream can't be counted beforehand and is joined plainly.
    """
    records = transactions.select("TXN_ID", *TXN_FIELDS)
    for entities, keys, fields in ((accounts, ACCOUNT_KEY, ACCOUNT_FIELDS), (customers, ["CUST_ID"], CUSTOMER_FIELDS)):
        entities = entities.select(*keys, *fields)
        if transactions.isStreaming:
            records = records.join(entities, keys, "left")
        else:
            hot = hot_keys_by_count(transactions.groupBy(*keys).count(), keys, "count")
            records = salted_join(records, entities, keys, ["TXN_ID"], hot, "left")
    return records.select("TXN_ID", *RECORD_FIELDS)


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key (the least by the remaining columns), for dimension lookups."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("r"))
    return picked.select(*keys, *[F.col(f"r.`{c}`").alias(c) for c in rest])


def payload(records: DataFrame) -> DataFrame:
    """TXN_ID and PAYLOAD, the JSON request body: 25 keys in record order, nulls written as null.

    Four fields are JSON numbers; the others are strings, numbers among them in
    plain decimal digits.
    """
    fields = [
        F.col(c) if c in NUMBER_FIELDS else F.col(c).cast("string").alias(c) for c in RECORD_FIELDS
    ]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return records.select("TXN_ID", body.alias("PAYLOAD"))


def apply_scorer(
    requests: DataFrame,
    make_scorer: Callable[[], Scorer],
    in_flight: int = 8,
    arguments: tuple[str, ...] = ("PAYLOAD",),
    kept: tuple[str, ...] = ("TXN_ID",),
) -> DataFrame:
    """Call a Python scorer for every request and return its responses: the ``kept`` columns, STATUS, BODY and ERROR.

    The scorer gets the columns named in ``arguments``, in that order.

    ``make_scorer`` runs once per task on the executor, so connections are opened
    per partition, not per row. It travels to the executors with the task, so it
    should be self-contained (a closure, or a function of an installed module). Each
    task keeps up to ``in_flight`` calls going in threads; pass 1 for a scorer that
    threads can't share. A call that raises yields STATUS and BODY null and the error
    message in ERROR. Task retries, and every action on the result, call the scorer
    again: store the responses, and let the scorer be idempotent per request.
    """

    # A closure, so it is shipped to the executors by value with the caller's factory.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = make_scorer()

        def call(*values) -> tuple[int | None, str | None, str | None]:
            try:
                status, body = scorer(*values)
                return int(status), body, None
            except Exception as exc:
                return None, None, f"{type(exc).__name__}: {exc}"

        def work_off(waiting: Iterator[tuple], answers: list) -> None:
            # Each thread takes the next request when it is free; next() on an enumerated zip is one step for threads.
            for i, values in waiting:
                answers[i] = call(*values)

        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                answers = [None] * batch.num_rows
                waiting = enumerate(zip(*[batch.column(c).to_pandas().tolist() for c in arguments]))
                for done in [pool.submit(work_off, waiting, answers) for _ in range(in_flight)]:
                    done.result()
                # The kept columns go back as they came, without being turned into Python values.
                response = zip(("STATUS", "BODY", "ERROR"), (pa.int32(), pa.string(), pa.string()))
                answered = {name: pa.array([answer[i] for answer in answers], kind) for i, (name, kind) in enumerate(response)}
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | answered)

    needed = requests.select(*dict.fromkeys([*kept, *arguments]))
    response = StructType([*needed.select(*kept).schema, *StructType.fromDDL("STATUS int, BODY string, ERROR string")])
    return needed.mapInArrow(run, response)


def latest_replies(replies: DataFrame) -> DataFrame:
    """The last call per TXN_ID (greatest CALL_TS) with all its columns, plus CALLS."""
    columns = [c for c in replies.columns if c != "TXN_ID"]
    picked = replies.groupBy("TXN_ID").agg(
        F.max_by(F.struct(*columns), F.col("CALL_TS")).alias("r"), F.count(F.lit(1)).alias("CALLS")
    )
    return picked.select("TXN_ID", *[F.col(f"r.`{c}`").alias(c) for c in columns], "CALLS")


def replay_scorer(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Score requests from a reply log: each gets its transaction's latest logged reply.

    A request without any logged reply is a failed call with the error 'no reply'.
    """
    latest = latest_replies(replies).select("TXN_ID", "STATUS", "BODY", "ERROR", F.lit(True).alias("SEEN"))
    joined = requests.select("TXN_ID").join(latest, "TXN_ID", "left")
    return joined.select(
        "TXN_ID", "STATUS", "BODY",
        F.when(F.col("SEEN").isNull(), F.lit(NO_REPLY)).otherwise(F.col("ERROR")).alias("ERROR"),
    )


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column that is computed once for a row, however often it is used or filtered by.

    As the row of a generator it isn't written out again at each place that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def read_replies(responses: DataFrame) -> DataFrame:
    """Responses with PARSE_OK and OUTCOME, and the parsed body (``__parsed``) to take fields from."""
    read = with_computed(responses, "__parsed", as_first_element(reply_text()))
    read = with_computed(read, "PARSE_OK", reply_parses(reply_text(), F.col("__parsed")))
    return read.withColumn("OUTCOME", outcome(F.col("STATUS"), F.col("PARSE_OK")))


def score_outcomes(responses: DataFrame) -> DataFrame:
    """Responses with PARSE_OK, OUTCOME, the three risk fields (null unless ok) and REPORT."""
    # The fields are taken from the parsed reply outside of generators, so that only those in use are.
    fields = reply_fields(reply_text(), F.col("__parsed"), F.col("PARSE_OK"))
    return read_replies(responses).select(*responses.columns, "PARSE_OK", "OUTCOME", *fields).select(
        "*",
        report_text(
            F.col("OUTCOME"), F.col("STATUS"), F.col("BODY"), F.col("ERROR"),
            F.col("RISK_LABEL"), F.col("RISK_SCORE"), F.col("EXPLANATION"),
        ).alias("REPORT"),
    )


def latest_verdicts(replies: DataFrame) -> DataFrame:
    """OUTCOME, RISK_SCORE and HIGH (whether the label is 'high') of the last call per TXN_ID, plus CALLS.

    Replies are read before the last one is picked, and outcomes are picked by number. So no
    text is shuffled or kept in an aggregation, which would have to sort its rows for it.
    """
    names = F.array(*[F.lit(name) for name in OUTCOMES])
    last = lambda c: F.max_by(c, F.col("CALL_TS"))
    picked = read_replies(replies).groupBy("TXN_ID").agg(
        last(F.array_position(names, F.col("OUTCOME"))).alias("PLACE"),
        last(F.when(F.col("PARSE_OK"), reply_score(F.col("__parsed")))).alias("RISK_SCORE"),
        last(F.when(F.col("PARSE_OK"), has_label(F.col("__parsed"), "high"))).alias("HIGH"),
        F.count(F.lit(1)).alias("CALLS"),
    )
    return picked.select("TXN_ID", F.element_at(names, F.col("PLACE").cast("int")).alias("OUTCOME"), "RISK_SCORE", "HIGH", "CALLS")
