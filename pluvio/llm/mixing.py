"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, the expected number of copies the mix takes of it.
Of all rates between 0 and ``most`` that give every source its target number of
words, entropy balancing picks those closest to taking each document once.  The
answer tilts the odds of a document exponentially in its size, with one factor
for each source: the minimum of a convex dual function, found by Newton steps
whose sums Spark computes over all documents.  Rates are then rounded to whole
copies so that each source still meets its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, share, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
STEPS = 60
BINS = 1024
LEVELS = 3


def words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (``source`` and its ``words``) with the ``target`` words of each source.

    Targets are shares by weight, at most ``most`` times a source's size.  Sources go
    by code point with NULL last and take the weights in turn.  What a source can't
    take is shared among the others by weight, until none is above its limit.
    """
    # A row's number after the sort holds its partition's number and its place there.
    numbered = sizes.orderBy(F.asc_nulls_last("source")).withColumn("number", F.monotonically_increasing_id())
    ordered = written(numbered, "mix-sources")
    part, place = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, {0: 0}
    for number, n in sorted(ordered.groupBy(part.cast("int")).count().collect()):
        offsets[number], before = before % len(weights), before + n
    offset = F.array(*[F.lit(offsets.get(i, 0)) for i in range(max(offsets) + 1)])[part.cast("int")]
    weight = F.array(*[F.lit(float(w)) for w in weights])[((place + offset) % len(weights)).cast("int")]
    weighed = written(ordered.select("source", "words", weight.alias("weight")), "mix-weights")
    # Sources are full once their share passes their limit; that leaves more for the others.
    limit, unit, closed = most * F.col("words"), 0.0, -1
    while True:
        full = limit < unit * F.col("weight")
        total, taken, open_, n = weighed.agg(
            F.sum("words"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n <= closed:
            return weighed.select("source", "words", F.least(limit.cast("double"), unit * F.col("weight")).alias("target"))
        unit, closed = (total_share * (total or 0) - taken) / open_ if open_ else math.inf, n


def _rate(tilt: Column, size: Column, most: float) -> Column:
    """Copies expected of a document: 1 at no tilt, towards ``most`` or 0 as the tilt grows with its size."""
    bent = F.when(size == 0, 0.0).otherwise(F.least(F.greatest(tilt * size, F.lit(-700.0)), F.lit(700.0)))
    return most / (1 + (most - 1) * F.exp(-bent))


def balance(cells: DataFrame, goals: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``goals`` (see ``targets``) with the ``tilt`` of each source at which its expected words meet its target.

    ``cells`` counts documents by ``source`` and ``size``, which is all the dual
    depends on.  Every step is one aggregate over the cells of the sources still
    open.  A Newton step that would leave the interval known to hold the answer is
    replaced by its middle.  A source that takes everything, or nothing, needs an
    endless tilt and is set to it at once.
    """
    words, target, tilt, low, high, taken, slope = map(F.col, ("words", "target", "tilt", "low", "high", "taken", "slope"))
    endless = F.when(words == 0, 0.0).when(target <= 0, -math.inf).when(target >= most * words * (1 - 1e-12), math.inf)
    state = goals.select("source", "words", "target", F.coalesce(endless, F.lit(0.0)).alias("tilt"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), endless.isNull().alias("open"))
    state, open_ = _counted(state)
    rate = _rate(tilt, F.col("size"), most)
    mass = F.col("n") * F.col("size")
    low_now, high_now = F.when(taken < target, tilt).otherwise(low), F.when(taken < target, high).otherwise(tilt)
    newton = F.when(slope > 0, tilt + (target - taken) / slope)
    middle = (
        F.when((low > -math.inf) & (high < math.inf), (low + high) / 2)
        .when(tilt != 0, tilt * 2)
        .otherwise(F.signum(target - taken) * 1e-3)
    )
    for _ in range(STEPS):
        if not open_:
            break
        now = state.where("open").withColumnRenamed("source", "own")
        # The state's columns are the same for all cells of a source, so they may be keys as well.
        sums = cells.join(now, F.col("source").eqNullSafe(F.col("own"))).groupBy("source", "words", "target", "tilt", "low", "high").agg(
            F.sum(mass * rate).alias("taken"), F.sum(mass * F.col("size") * rate * (1 - rate / most)).alias("slope")
        )
        narrowed = sums.withColumns({"low": low_now, "high": high_now, "open": F.abs(taken - target) > 1e-6 * target})
        step = F.when(~F.col("open"), tilt).when((newton > low) & (newton < high), newton).otherwise(middle)
        state, open_ = _counted(state.where("NOT open").unionByName(narrowed.withColumn("tilt", step).select(*state.columns)))
    return state.select("source", "words", "target", "tilt")


def _counted(state: DataFrame) -> tuple[DataFrame, int]:
    """``state`` as a stored table, and how many of its sources are open, counted while it is written."""
    seen = Observation()
    return written(state.observe(seen, F.count_if("open").alias("open")), "mix-tilts"), seen.get["open"]


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", into: str = "mix", weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with a struct column ``into``: size, source_size, target, rate and copies.

    ``size`` gives a document's size as a whole number (see ``words``).

    A document's copies are its rate rounded up or down, as a draw from its id
    decides.  The draw that divides up from down is moved a little for each
    source, so that the words taken come as near to the target as whole
    documents allow.  Texts without words are taken once.  Rows that repeat an
    id are drawn alike, a NULL source is a source, and runs agree.  Sources may
    be as many as documents: what is known of each is a table, never a list on
    the driver.  No rows give no rows.
    """
    source = F.col(f"`{source_col}`").cast("string")
    slim = written(docs.select(source.alias("source"), size.alias("size"), share(id_col, "mix").alias("draw")), "mix-sizes")
    cells = written(slim.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words"))
    plan = _cuts(slim, balance(cells, targets(sizes, weights, total_share, most), most), most)
    # Names that no column of the input has.
    free = "_"
    while any(c.startswith(free) for c in docs.columns):
        free += "_"
    plan = plan.select(F.col("source").alias(f"{free}source"), F.struct("words", "target", "tilt", "cut").alias(f"{free}plan"))
    placed = docs.withColumn(f"{free}size", size).join(plan, source.eqNullSafe(F.col(f"{free}source")))
    own, of_source = F.col(f"{free}size"), F.col(f"{free}plan")
    rate = _rate(of_source["tilt"], own, most)
    found = F.struct(
        own.alias("size"), of_source["words"].alias("source_size"), of_source["target"].alias("target"), rate.alias("rate"),
        (F.floor(rate) + F.when(_lateness(rate, share(id_col, "mix")) < of_source["cut"], 1).otherwise(0)).cast("long").alias("copies"),
    )
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], found.alias(into))


def _lateness(rate: Column, draw: Column) -> Column:
    """Documents below a cut are rounded up; a cut at 0 rounds up as often as the rate says.  Whole rates never are."""
    rest = rate - F.floor(rate)
    return F.when(rest > 0, draw - rest).otherwise(1.0)


def _cuts(slim: DataFrame, tilts: DataFrame, most: float) -> DataFrame:
    """``tilts`` (see ``balance``) with the ``cut`` that brings each source's words nearest to its target, from sums over ever finer bins."""
    width, last = 2 / BINS, LEVELS - 1
    state = tilts.withColumns({"cut": F.lit(-1.0), "need": F.col("target")})
    keys, every = ["source", "words", "target", "tilt", "cut"], Window.partitionBy("source")
    for level in range(LEVELS):
        rows = slim.join(state.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
        rate = _rate(F.col("tilt"), F.col("size"), most)
        late = F.floor((_lateness(rate, F.col("draw")) - F.col("cut")) / width)
        # Documents outside the bins are settled: they have no bin and add nothing to ``up``.
        binned = rows.withColumns({"bin": F.when(late.between(0, BINS - 1), late), "sure": F.col("size") * F.floor(rate)})
        up = F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("size"))), F.lit(0))
        sums = binned.groupBy(*keys, "need", "bin").agg(up.alias("up"), F.sum("sure").alias("sure"))
        if level == 0:
            # First copies are taken in any case.
            sums = sums.withColumn("need", F.col("need") - F.sum("sure").over(every))
        sums = sums.withColumn("reached", F.sum("up").over(every.orderBy("bin")))
        left = F.col("need") - F.col("reached") + F.col("up")
        passing = F.col("bin").isNotNull() & (F.col("reached") > F.col("need"))
        found = sums.groupBy(*keys).agg(
            F.min(F.when(passing, F.struct("bin", "up", left.alias("left")))).alias("hit"), (F.max("need") - F.sum("up")).alias("spare")
        )
        # The last bins hold single documents: take one more if that ends nearer to the target.
        more = F.when(F.col("hit.up") < 2 * F.col("hit.left"), 1).otherwise(0) if level == last else F.lit(0)
        cut = F.col("cut") + F.coalesce(F.col("hit.bin") + more, F.lit(BINS)) * width
        state = written(found.select("source", "words", "target", "tilt", cut.alias("cut"), F.coalesce("hit.left", "spare").alias("need")), "mix-cuts")
        width /= BINS
    return state.drop("need")


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = written(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "sized")
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mix(sized, F.col("size")).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    into = "mix"
    while into in docs.columns:
        into += "_"
    mixed = mix(docs, words(F.col(f"`{text_col}`")), id_col, source_col, into)
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{into}.copies"))).alias(into)
    return mixed.where(F.col(f"{into}.copies") > 0).select(*[F.col(f"`{c}`") for c in docs.columns], copies).drop(into)
