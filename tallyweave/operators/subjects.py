"""How users move between and through subjects: related subjects and the way from view to purchase.

Events come in the flat shape of :mod:`tallyweave.operators.events`. A subject is the pair of type and id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.time import in_window
from tallyweave.operators.events import number_subjects

SUBJECT = ("subject_type", "subject_id")

# A user's subjects are compared in pieces of about this many.
PIECE_SUBJECTS = 128

# A task counts the users that its subjects share with all others in a table of at most about this many cells.
TASK_CELLS = 1 << 24
LEAST_TASKS = 32
PAIRS_AT_A_TIME = 1 << 20


def shared_users(events: DataFrame, piece_subjects: int = PIECE_SUBJECTS) -> DataFrame:
    """``a, b, shared_users`` for every two subjects that share a user, ``a`` the lesser of the two.

    A user's subjects are cut into pieces, and every two pieces meet in a row of their own. So the pairs of
    a very active user are spread over many tasks, and no row gives more than the pairs of two pieces.
    """
    subject = F.struct(F.col("subject_type").alias("type"), F.col("subject_id").alias("id"))
    seen = events.select("user_id", subject.alias("subject")).distinct()
    sizes = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / piece_subjects).alias("pieces"), F.count(F.lit(1)).alias("n"))
    piece = F.pmod(F.xxhash64("subject"), F.col("pieces"))
    pieces = (seen.join(sizes.where("n > 1"), "user_id").groupBy("user_id", "pieces", piece.alias("piece"))
              .agg(F.collect_list("subject").alias("subjects")))
    first = pieces.select("user_id", F.col("piece").alias("i"), F.explode(F.sequence("piece", F.col("pieces") - 1)).alias("j"),
                          F.col("subjects").alias("_a"))
    second = pieces.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("piece"))).alias("i"),
                           F.col("piece").alias("j"), F.col("subjects").alias("_b"))
    pairs = first.join(second, ["user_id", "i", "j"]).select("i", "j", F.explode("_a").alias("a"), "_b").select(
        "i", "j", "a", F.explode("_b").alias("b")).where("i < j OR a < b")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared_users"))


def _count_shared(lists: pa.ListArray, part: int, parts: int, counts: np.ndarray) -> None:
    """Add the users' pairs of a subject of this part and any subject to ``counts``."""
    ends, subjects = lists.offsets.to_numpy(), lists.values.to_numpy()
    at = ends[0] + np.flatnonzero(subjects[ends[0]:ends[-1]] % parts == part)
    user = np.searchsorted(ends, at, "right") - 1
    starts, sizes, rows = ends[user], ends[user + 1] - ends[user], subjects[at] // parts
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(at):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + PAIRS_AT_A_TIME, "right")))
        n = sizes[first:last]
        others = np.arange(total[last - 1] - before) + np.repeat(starts[first:last] - (total[first:last] - n - before), n)
        np.add.at(counts.reshape(-1), np.repeat(rows[first:last].astype(np.int64) * counts.shape[1], n) + subjects[others], 1)
        first = last


def related_subjects(events: DataFrame, as_of_ms: int, k: int = 10) -> DataFrame:
    """For each subject the ``k`` others that share the most users with it in the past month.

    Ties go to the lesser type, null first, and then the lesser id. A subject without a shared user has no row.

    Active users have thousands of subjects, and so millions of pairs. These are counted inside the tasks,
    each for some of the subjects, and only the ``k`` best of each subject leave them.
    """
    recent = events.where(in_window(F.col("event_ts"), as_of_ms, 30)).withColumn("city", F.lit(""))
    numbers = number_subjects(recent).select(*SUBJECT, (F.col("subject_no") - 1).alias("no"))
    subjects = numbers.count()
    parts = max(LEAST_TASKS, -(-subjects * subjects // TASK_CELLS))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            if batch.num_rows:
                if counts is None:
                    part = batch.column("part")[0].as_py()
                    counts = np.zeros((-(-subjects // parts), subjects), np.int32)
                _count_shared(batch.column("subjects"), part, parts, counts)
        for row, shared in enumerate(counts if counts is not None else ()):
            if (no := row * parts + part) < subjects:
                shared[no] = 0
                least = max(1, np.partition(shared, -k)[-k]) if k < subjects else 1
                others = np.flatnonzero(shared >= least)
                others = others[np.argsort(-shared[others], kind="stable")][:k]  # equal ones stay in their order
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(others), no, np.int32)), pa.array(np.arange(1, len(others) + 1, dtype=np.int32)),
                     pa.array(others.astype(np.int32)), pa.array(shared[others].astype(np.int64))], ["of", "rank", "other", "shared_users"])

    same = [F.col("s.subject_type").eqNullSafe(F.col("n.subject_type")), F.col("s.subject_id") == F.col("n.subject_id")]
    users = (recent.where("user_id IS NOT NULL").select("user_id", *SUBJECT).distinct().alias("s").join(numbers.alias("n"), same)
             .groupBy("user_id").agg(F.collect_list("no").alias("subjects")).where(F.size("subjects") > 1))
    touched = F.array_distinct(F.transform("subjects", lambda no: (no % parts).cast("int")))
    ranked = (users.select(F.explode(touched).alias("part"), "subjects").repartitionById(parts, F.col("part"))
              .mapInArrow(best, "of int, rank int, other int, shared_users long"))
    named = lambda name, kind: numbers.select(F.col("no").alias(name), F.col("subject_type").alias(f"{kind}_type"),
                                              F.col("subject_id").alias(f"{kind}_id"))
    return ranked.join(named("of", "subject"), "of").join(named("other", "related"), "other").select(
        *SUBJECT, "rank", "related_type", "related_id", "shared_users")


def conversion_funnel(events: DataFrame, as_of_ms: int) -> DataFrame:
    """``viewers, clickers, buyers`` of each viewed subject in the past month.

    A clicker viewed before clicking, and a buyer did both, in that order, before buying; equal times are in
    order. Each user and subject is summed up in the first and last time of each step. They decide all but the
    few cases where one click came before the first view and another after the last purchase. Only for these
    are the clicks in between looked up.
    """
    recent = events.where(in_window(F.col("event_ts"), as_of_ms, 30))
    at = lambda step: F.when(F.col("event_type") == step, F.col("event_ts"))
    steps = recent.where(F.col("event_type").isin("view", "click", "purchase")).groupBy(*SUBJECT, "user_id").agg(
        F.min(at("view")).alias("viewed"), F.min(at("click")).alias("first_click"), F.max(at("click")).alias("last_click"),
        F.max(at("purchase")).alias("bought")).where("viewed IS NOT NULL")
    clicked = F.coalesce(F.col("last_click") >= F.col("viewed"), F.lit(False))
    inside = F.col("first_click").between(F.col("viewed"), F.col("bought")) | F.col("last_click").between(F.col("viewed"), F.col("bought"))
    open_cases = steps.where("viewed <= bought AND first_click < viewed AND last_click > bought").select(
        *(F.col(c).alias(f"_{c}") for c in (*SUBJECT, "user_id")), "viewed", "bought")
    same = [F.col("subject_type").eqNullSafe(F.col("_subject_type")), F.col("subject_id") == F.col("_subject_id"),
            F.col("user_id") == F.col("_user_id"), F.col("event_ts").between(F.col("viewed"), F.col("bought"))]
    late_found = (recent.where("event_type = 'click'").join(open_cases, same).select(*SUBJECT, "user_id").distinct()
                  .groupBy(*SUBJECT).agg(F.count(F.lit(1)).alias("buyers")))
    counted = steps.groupBy(*SUBJECT).agg(F.count(F.lit(1)).alias("viewers"), F.count_if(clicked).alias("clickers"),
                                          F.count_if(F.coalesce(inside, F.lit(False))).alias("buyers"))
    none = F.lit(0).cast("long")
    return (counted.unionByName(late_found.withColumns({"viewers": none, "clickers": none})).groupBy(*SUBJECT)
            .agg(*(F.sum(c).alias(c) for c in ("viewers", "clickers", "buyers"))))
