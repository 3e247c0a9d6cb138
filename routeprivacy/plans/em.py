"""Expectation-maximisation over report histograms, factorised.

With r = p(1-q) / (q(1-p)), a report y scores true position i as
L(y; i) = K(y) * a_i, where a_i = r when y[i] is '1' and 1 otherwise, and
K(y) does not depend on i.  K cancels in the posterior, so one iteration is

    den      = a^T theta b                 for every histogram row (y, z, c)
    theta'   = theta * sum_rows(c * a b^T / den) / N

The histogram is packed once: blocks of rows, every position's bits eight to a byte, are
cached, so that an iteration reads a few bytes per row and numpy works along
thousands of rows at a time.  Each partition returns one D x D partial sum per
campaign.  Spark adds them per (campaign, cell), so
the driver receives only theta -- D*D numbers per campaign -- between
iterations.  The blocks are scanned once per iteration; their lineage does not
grow across iterations, so a lost executor only recomputes its cached
partitions.  Several campaigns, each with its own D, p, q, stop rule and
support, are fitted in the same scans, and so are several ways to count the same
reports.

The log-likelihood of the reports under the theta an iteration starts from
comes out of the same pass: sum c * (log den + log K(y) + log K(z)).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprivacy.functions.bits import one_hot
from routeprivacy.settings import CONVERGED, FIRST_LARGE_CHANGE, FIXED, SMALL_GAIN, Estimation, Noise, SettingsError


class EstimationError(ValueError):
    """Raised when a campaign cannot be estimated (no reports, or settings without information)."""


@dataclass
class Problem:
    """One estimation: its key, domain size, settings, candidate support and starting point."""

    key: int
    size: int
    noise: Noise
    estimation: Estimation = field(default_factory=Estimation)
    support: np.ndarray | None = None  # D x D booleans; None means every route
    theta: np.ndarray | None = None  # starting theta; None means 1/D^2 on the support
    iteration: int = 0  # iterations already done (resume)
    last_delta: float | None = None  # delta of the last iteration already done
    rows: int | None = None  # key of the histogram rows to fit; None means its own
    draw: int = 0  # which of a row's counts to use, where rows have several


@dataclass
class Fit:
    """The outcome of one estimation."""

    key: int
    size: int
    theta: np.ndarray  # D x D, not normalised
    support: np.ndarray
    iterations: int
    deltas: list[float]  # delta of iterations 1..n (only those run here, after any resumed ones)
    log_likelihoods: list[float]  # at theta_0 .. theta_n when tracked
    reports: float

    def normalised(self) -> np.ndarray:
        total = self.theta[self.support].sum()
        return self.theta / total if total > 0 else self.theta


# Histogram rows packed into one block, and rows per scan task: enough work per task to outweigh its fixed cost.
ROWS_PER_BLOCK = 1 << 16
ROWS_PER_TASK = 250_000
TASKS_PER_CORE = 3
# Numbers worked on at once, so that they stay in a core's cache.
TOGETHER = 1 << 15

BLOCKS = "_key long, rows long, starts binary, ends binary, counts binary, n array<double>, ones array<double>"


def _bits(texts: pa.Array, width: int) -> np.ndarray:
    """Reports as rows of booleans."""
    if texts.null_count:
        raise ValueError("null report in histogram")
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]].reshape(len(texts), width) == 49


def _packing(sizes: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Arrow batch function that packs histogram rows of domain ``sizes`` by key."""

    def block(key: int, parts: list[tuple]) -> pa.RecordBatch:
        starts, ends, counts, ones = (np.concatenate(column) for column in zip(*parts, strict=True))
        packed = [np.packbits(bits, axis=0).T.tobytes() for bits in (starts, ends)]
        columns = [[key], [len(counts)], *([x] for x in packed), [counts.tobytes()], [counts.sum(axis=0, dtype=float)], [ones @ counts]]
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 3, *[pa.list_(pa.float64())] * 2]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")]
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for key in np.unique(keys).tolist():
                rows = batch.filter(pa.array(keys == key))
                starts, ends = (_bits(rows.column(c), sizes[key]) for c in (1, 2))
                counts = rows.column(3)
                if pa.types.is_floating(counts.type):
                    counts = counts.to_numpy()[:, None]
                else:
                    counts = np.frombuffer(b"".join(counts.to_pylist()), dtype=np.uint8).reshape(len(counts), -1)
                parts = waiting.setdefault(key, [])
                parts.append((starts, ends, counts, (starts.sum(axis=1) + ends.sum(axis=1)).astype(float)))
                if sum(len(p[0]) for p in parts) >= ROWS_PER_BLOCK:
                    yield block(key, waiting.pop(key))
        for key, parts in waiting.items():
            yield block(key, parts)

    return pack


def _summing(groups: dict[int, tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Arrow batch function of one iteration: per fit the sums of c * a b^T / den and of c * log den."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for key, rows, *packed in zip(*(batch.column(c).to_pylist() for c in range(5)), strict=True):
                width, ratio, fits, draws, thetas = groups[key]
                # Eight entries of a or b for every byte; each has one position's bits of eight rows.
                table = np.where(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), ratio, 1.0)
                starts, ends = (np.frombuffer(x, dtype=np.uint8).reshape(width, -1) for x in packed[:2])
                kind = np.float64 if len(packed[2]) == 8 * rows else np.uint8
                counts = np.frombuffer(packed[2], dtype=kind).reshape(rows, -1)
                sums, gain = found.setdefault(key, [np.zeros((len(fits) * width, width)), np.zeros(len(fits))])
                size = 8 * max(8, TOGETHER // (8 * len(fits) * width))
                for at in range(0, rows, size):
                    c = counts[at : at + size, draws].T
                    near = slice(at // 8, (at + size) // 8)
                    a, b = (table.take(x[:, near], axis=0).reshape(width, -1)[:, : c.shape[1]] for x in (starts, ends))
                    den = ((thetas.T @ a).reshape(len(fits), width, -1) * b).sum(axis=1)
                    sums += (a * (c / den)[:, None]).reshape(len(fits) * width, -1) @ b.T
                    gain += (c * np.log(den)).sum(axis=1)
        for key, (sums, gain) in found.items():
            fits = groups[key][2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(fits, pa.int64()), pa.array(gain), pa.array(list(sums.reshape(len(fits), -1)), pa.list_(pa.float64()))],
                ["_key", "ll", "sums"],
            )

    return step


def _pass(
    blocks: DataFrame, problems: dict[int, Problem], thetas: dict[int, np.ndarray], keys: list[int]
) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """One iteration's sums of c * a b^T / den and of c * log den, per key.

    One scan of the cached blocks.  Spark adds the partial sums cell by cell, so
    the driver receives one number per route, whatever the number of reports.
    """
    sharing: dict[int, list[int]] = {}
    for k in keys:
        sharing.setdefault(_rows_of(problems[k]), []).append(k)
    groups = {
        rows: (
            problems[fits[0]].size,
            float(problems[fits[0]].noise.ratio),
            fits,
            [problems[k].draw for k in fits],
            np.concatenate([thetas[k] for k in fits], axis=1),
        )
        for rows, fits in sharing.items()
    }
    active = blocks.where(F.col("_key").isin(list(groups)))
    parts = active.mapInArrow(_summing(groups), "_key long, ll double, sums array<double>")
    cells = parts.select("_key", F.posexplode(F.concat(F.array("ll"), F.col("sums"))).alias("idx", "value"))
    found = {k: np.zeros(problems[k].size ** 2 + 1) for k in keys}
    summed = cells.groupBy("_key", "idx").agg(F.sum("value").alias("value")).toArrow()
    key, idx, value = (summed.column(c).to_numpy() for c in ("_key", "idx", "value"))
    order = np.argsort(key, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        if len(rows):
            found[int(key[rows[0]])][idx[rows]] = value[rows]
    sums = {k: v[1:].reshape(problems[k].size, problems[k].size) for k, v in found.items()}
    return sums, {k: float(v[0]) for k, v in found.items()}


def _rows_of(problem: Problem) -> int:
    return problem.key if problem.rows is None else problem.rows


def _fixed_likelihood(problem: Problem, total: float, ones: float) -> float:
    """The part of the log-likelihood that does not depend on theta: the sum of c * (log K(y) + log K(z))."""
    p, q, d = float(problem.noise.p), float(problem.noise.flip), problem.size
    log_const = 2.0 * math.log((1.0 - p) / (1.0 - q)) + 2.0 * d * math.log(1.0 - q)
    return total * log_const + ones * (math.log(q) - math.log(1.0 - q))


def _stops(rule: str, delta: float, iteration: int, est: Estimation) -> bool:
    if iteration >= est.max_iterations:
        return True
    if rule == CONVERGED:
        return delta < est.threshold
    if rule == FIRST_LARGE_CHANGE:
        return delta >= est.threshold
    return False


class StateStore:
    """Saves theta and the iteration count after every iteration, as small Parquet folders.

    Each iteration goes to its own ``iteration=<n>`` folder, written by Spark
    and committed atomically; a folder left half-written by a crash holds no
    data files and is not read back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(self, key: int, iteration: int, delta: float | None, theta: np.ndarray) -> None:
        flat = theta.ravel().tolist()
        rows = [(int(key), float(delta) if delta is not None else None, i, float(v)) for i, v in enumerate(flat)]
        schema = "key long, delta double, idx int, theta double"
        (
            self.spark.createDataFrame(rows, schema)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.path}/key={int(key)}/iteration={int(iteration)}")
        )

    def load(self, key: int, size: int) -> tuple[int, float | None, np.ndarray] | None:
        """The last saved (iteration, delta, theta) of ``key``, or None when nothing was saved."""
        folder = f"{self.path}/key={int(key)}"
        try:
            saved = self.spark.read.parquet(folder)
        except Exception as err:  # no state yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        last = saved.agg(F.max("iteration")).first()[0]
        if last is None:
            return None
        rows = saved.where(F.col("iteration") == last).select("idx", "theta", "delta").collect()
        theta = np.zeros(size * size)
        delta = None
        for r in rows:
            theta[r["idx"]] = r["theta"]
            delta = r["delta"]
        return int(last), delta, theta.reshape(size, size)


def fit_many(
    histogram: DataFrame,
    problems: list[Problem],
    key: str | None = None,
    track_likelihood: bool = False,
    state: StateStore | None = None,
    skip_empty: bool = False,
) -> dict[int, Fit]:
    """Fit every problem over ``histogram`` (noise_start, noise_end, count[, key]) in shared scans.

    Rows whose key has no problem are ignored.  A problem without reports
    raises :class:`EstimationError`, or is left out with ``skip_empty``.

    ``count`` may also be binary, one byte for each of several ways to count the same
    reports; a problem's ``rows`` and ``draw`` tell which it uses.  Problems that share
    rows share their size and noise.
    """
    if not problems:
        return {}
    for pr in problems:
        pr.noise.check()
        pr.estimation.check()
        if pr.size < 1:
            raise SettingsError(f"domain size {pr.size} must be at least 1")
    by_key = {pr.key: pr for pr in problems}
    sizes = {_rows_of(pr): pr.size for pr in problems}
    key_col = F.col(key).cast("long") if key else F.lit(problems[0].key).cast("long")
    count = F.col("count") if dict(histogram.dtypes)["count"] == "binary" else F.col("count").cast("double")

    blocks = (
        histogram.select(key_col.alias("_key"), "noise_start", "noise_end", count.alias("count"))
        .where(F.col("_key").isin(list(sizes)))
        .mapInArrow(_packing(sizes), BLOCKS)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached = blocks
    try:
        per_draw = F.posexplode(F.arrays_zip("n", "ones")).alias("draw", "of")
        counted = blocks.select("_key", "rows", per_draw).groupBy("_key", "draw")
        counted = counted.agg(F.sum("of.n").alias("n"), F.sum("of.ones").alias("ones"), F.sum("rows").alias("rows")).collect()
        found = {(r["_key"], r["draw"]): r for r in counted}
        found = {k: found[_rows_of(pr), pr.draw] for k, pr in by_key.items() if (_rows_of(pr), pr.draw) in found}
        totals = {k: r["n"] for k, r in found.items()}
        fixed = {k: _fixed_likelihood(by_key[k], r["n"], r["ones"]) for k, r in found.items()}
        rows = sum(r["rows"] for r in counted)
        if skip_empty:
            by_key = {k: pr for k, pr in by_key.items() if totals.get(k)}
        # Every task returns D x D sums per fit, so there are no more tasks than keep the machines busy.
        busy = TASKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
        partitions = min(blocks.rdd.getNumPartitions(), max(1, math.ceil(rows / ROWS_PER_TASK)), busy)
        blocks = blocks.coalesce(partitions)
        thetas, supports, deltas, lls, done, last = {}, {}, {}, {}, {}, {}
        for k, pr in by_key.items():
            if not totals.get(k):
                raise EstimationError(f"no valid reports for {k}")
            d = pr.size
            support = np.ones((d, d), dtype=bool) if pr.support is None else pr.support.astype(bool)
            supports[k] = support
            thetas[k] = np.where(support, 1.0 / (d * d), 0.0) if pr.theta is None else np.array(pr.theta, float)
            deltas[k], lls[k] = [], []
            done[k] = pr.iteration
            last[k] = pr.last_delta
        active = []
        for k, pr in by_key.items():
            est = pr.estimation
            finished = done[k] >= est.max_iterations or (
                last[k] is not None and done[k] > 0 and _stops(pr.estimation.stop, last[k], done[k], est)
            )
            if not finished:
                active.append(k)
        while active:
            sums, ll = _pass(blocks, by_key, thetas, active)
            still = []
            for k in active:
                pr = by_key[k]
                lls[k].append(ll[k] + fixed[k])
                # A pass tells the likelihood that the iteration before it reached.
                if pr.estimation.stop == SMALL_GAIN and len(lls[k]) > 1:
                    if (lls[k][-1] - lls[k][-2]) / totals[k] < pr.estimation.threshold:
                        continue
                new = thetas[k] * sums[k] / totals[k]
                new = np.where(supports[k], new, 0.0)
                delta = float(np.max(np.abs(new - thetas[k])[supports[k]])) if supports[k].any() else 0.0
                thetas[k] = new
                done[k] += 1
                deltas[k].append(delta)
                if state is not None:
                    state.save(k, done[k], delta, new)
                if not _stops(pr.estimation.stop, delta, done[k], pr.estimation):
                    still.append(k)
            active = still
        if track_likelihood:
            _, ll = _pass(blocks, by_key, thetas, list(by_key))
            for k in by_key:
                if len(lls[k]) == len(deltas[k]):
                    lls[k].append(ll[k] + fixed[k])
        return {
            k: Fit(
                key=k,
                size=by_key[k].size,
                theta=thetas[k],
                support=supports[k],
                iterations=done[k],
                deltas=deltas[k],
                log_likelihoods=lls[k],
                reports=totals[k],
            )
            for k in by_key
        }
    finally:
        cached.unpersist()


def fit(histogram: DataFrame, problem: Problem, **kwargs) -> Fit:
    """Fit a single problem; the histogram has no key column."""
    return fit_many(histogram, [problem], **kwargs)[problem.key]


def theta_table(spark: SparkSession, fits: list[Fit], normalise: bool = True, key: str | None = None) -> DataFrame:
    """(key?, origin_start, origin_end, theta) rows of supported routes; at most D*D per fit."""
    rows = []
    for f in fits:
        th = f.normalised() if normalise else f.theta
        d = f.size
        for i in range(d):
            for j in range(d):
                if f.support[i, j]:
                    rows.append((int(f.key), i, j, float(th[i, j]), int(f.iterations), d))
    schema = "_key long, i int, j int, theta double, iterations int, d int"
    df = spark.createDataFrame(rows, schema)
    out = df.select(
        F.col("_key"),
        one_hot(F.col("i"), F.col("d")).alias("origin_start"),
        one_hot(F.col("j"), F.col("d")).alias("origin_end"),
        "theta",
        "iterations",
    )
    if key:
        return out.withColumnRenamed("_key", key)
    return out.drop("_key", "iterations")


def support_mask(routes: DataFrame, size: int) -> np.ndarray:
    """D x D booleans of the routes in ``routes`` (origin_start, origin_end); at most D*D rows."""
    mask = np.zeros((size, size), dtype=bool)
    cells = routes.select(
        (F.instr("origin_start", "1") - 1).alias("i"), (F.instr("origin_end", "1") - 1).alias("j")
    ).distinct()
    for r in cells.collect():
        mask[r["i"], r["j"]] = True
    return mask


__all__ = [
    "CONVERGED",
    "EstimationError",
    "FIRST_LARGE_CHANGE",
    "FIXED",
    "Fit",
    "Problem",
    "StateStore",
    "fit",
    "fit_many",
    "support_mask",
    "theta_table",
]
