"""Mix overlapping sources to target weights, repeating as little text as possible.

Documents are added up by the set of sources they belong to.  A minimum-cost
flow sends the words of each set to its sources' quotas, and a second copy of a
set costs more than a first.  How much of each set the flow uses then decides
which documents enter, in an order drawn from a seed.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from .words import SPACE, columns_but

WEIGHTS = (5, 2, 1)
COPIES = 2
#: Bits of the drawn order that one round of the search for a cut settles.
DIGIT = 10
ORDER_BITS = 60
#: Share of the wanted words by which a choice of documents may miss them before another is tried.
MISS = 0.005


def quotas(sizes: dict[str | None, int], total: float, weights=WEIGHTS, copies: int = COPIES) -> dict[str | None, float]:
    """Share ``total`` words among sources by weight, none above ``copies`` times its size.

    Sources take the weights in turn, in code point order with NULL last.  What a
    source cannot take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    while len(out) < len(order):
        open_ = [s for s in order if s not in out]
        unit = max(0.0, total - sum(out.values())) / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > copies * sizes[s]]
        out |= {s: float(copies * sizes[s]) for s in full} if full else {s: unit * weight[s] for s in open_}
    return out


def cheapest_flow(supply: dict[str, int], members: dict[str, list], quota: dict, copies: int = COPIES) -> dict[str, int]:
    """Words to take of each set of sources so that quotas fill with the least repetition."""
    arcs: list[list] = []   # to, room, cost; the arc back follows each
    out = defaultdict(list)

    def arc(a, b, room: int, cost: int = 0) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])

    for name, size in supply.items():
        for copy in range(copies):
            arc("from", ("set", name), size, copy)
        for source in members[name]:
            arc(("set", name), ("source", source), copies * size)
    for source, words in quota.items():
        arc(("source", source), "to", round(words))
    while True:
        cost, by, queue, waiting = {"from": 0}, {}, deque(["from"]), {"from"}
        while queue:
            x = queue.popleft()
            waiting.discard(x)
            for i in out[x]:
                y, room, c = arcs[i]
                if room and cost[x] + c < cost.get(y, float("inf")):
                    cost[y], by[y] = cost[x] + c, i
                    if y not in waiting:
                        waiting.add(y)
                        queue.append(y)
        if "to" not in by:
            break
        path, x = [], "to"
        while x != "from":
            path.append(by[x])
            x = arcs[by[x] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    used = defaultdict(int)
    for i in out["from"]:
        used[arcs[i][0][1]] += arcs[i ^ 1][1]
    return used


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def cuts(sized: DataFrame, wanted: dict[str, int]) -> dict[str, tuple[int, int, int]]:
    """Of each set, the place in the drawn order up to which documents hold at most the wanted words.

    Returns that place, the words still wanted there and the size of the document
    at it, which would be too much.  Adds up the words by leading digits of the
    order, and then only within the digit where the wanted number is passed,
    until that holds a single document.
    """
    done = {name: (0, 0, 0) for name, words in wanted.items() if words <= 0}
    state = {name: (0, words) for name, words in wanted.items() if words > 0}
    shift = ORDER_BITS
    while state:
        shift = max(0, shift - DIGIT)
        ranges = sized.sparkSession.createDataFrame([(k, low) for k, (low, _) in state.items()], "set string, low long")
        inside = (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + (1 << (shift + DIGIT)))
        sums = defaultdict(list)
        for r in (sized.join(F.broadcast(ranges), "set").where(inside)
                  .groupBy("set", F.shiftright("place", shift).alias("digit"))
                  .agg(F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last"))
                  .orderBy("set", "digit").collect()):
            sums[r["set"]].append(r)
        for name, (_, words) in list(state.items()):
            del state[name]
            for r in sums[name]:
                if r["size"] <= words:
                    words -= r["size"]
                elif r["first"] == r["last"]:   # one document, or copies of one
                    done[name] = (r["first"], words, r["size"])
                    break
                else:
                    state[name] = (r["digit"] << shift, words)
                    break
            else:
                done[name] = (1 << ORDER_BITS, words, 0)
    return done


def search(sized: DataFrame, wanted: dict[str, int], rounds: int) -> dict[str, tuple[int, list, tuple[int, int] | None]]:
    """Of each set, by how many words its documents miss the wanted ones, their bands, and the
    size and place of the largest one passed over.

    A document too large for what is left is passed over, and later ones that
    fit are taken instead, unless the sum comes nearer if it is the last.
    """
    taken: dict[str, list] = {name: [] for name in wanted}
    options: dict[str, list] = {name: [] for name in wanted}
    passed: dict[str, tuple[int, int]] = {}
    start, left = dict.fromkeys(wanted, (0, 1 << 62)), dict(wanted)
    for _ in range(rounds):
        where = sized.sparkSession.createDataFrame([(k, *v) for k, v in start.items()], "set string, from long, most long")
        rest = sized.join(F.broadcast(where), "set").where("place >= from AND size <= most").select("set", "place", "size")
        for name, (place, words, size) in cuts(rest, left).items():
            first, most = start[name]
            if size:
                options[name].append((size - words, [*taken[name], (first, place + 1, most)]))
                passed[name] = max(passed.get(name, (0, 0)), (size, place))
            taken[name].append((first, place, most))
            start[name], left[name] = (place + 1, words), words
    return {name: (*min([*options[name], (max(0, left[name]), taken[name])], key=lambda option: option[0]), passed.get(name))
            for name in wanted}


def bands(sized: DataFrame, wanted: dict[str, int], rounds: int = 3) -> dict[str, list[tuple[int, int, int]]]:
    """Of each set, which documents hold nearly the wanted words: places from, to, and the largest size.

    Where they miss by more than ``MISS``, the largest document passed over is
    taken first and the others fill up what it leaves, if that comes nearer.
    """
    found = search(sized, wanted, rounds)
    again = {name: passed for name, (miss, _, passed) in found.items() if passed and miss > MISS * wanted[name]}
    if again:
        first = sized.sparkSession.createDataFrame([(k, place) for k, (_, place) in again.items()], "set string, first long")
        rest = sized.join(F.broadcast(first), "set").where("place != first").select("set", "place", "size")
        others = search(rest, {k: max(0, wanted[k] - size) for k, (size, _) in again.items()}, rounds)
        for name, (size, place) in again.items():
            miss = others[name][0] + max(0, size - wanted[name])
            if miss < found[name][0]:
                found[name] = (miss, [(place, place + 1, 1 << 62), *others[name][1]], None)
    return {name: chosen for name, (_, chosen, _) in found.items()}


def mix(docs: DataFrame, sources: Column | None = None, epochs: float = 1.5, weights=WEIGHTS, seed: int = 7) -> DataFrame:
    """Decide how often each document enters a mix of ``epochs`` times the words of ``docs``.

    ``sources`` is the array of sources a document belongs to, its column source
    alone by default.  Adds a struct ``mix``, in place of any column of that name,
    with size (in words), source_size and target (of its first source) and
    copies (0, 1 or 2).  Sources and their
    sets are added up on the driver, so there should be thousands of them, not
    millions.  A NULL source is one like any other; an empty array takes no
    part.  A NULL text has no words.  The same rows and seed give the same mix
    whatever their order; repeated rows are in or out together.
    """
    spark = docs.sparkSession
    groups = F.array_sort(F.array_distinct(F.array("source") if sources is None else sources))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - ORDER_BITS)
    marks = (F.to_json(groups).alias("set"), place.alias("place"), n_words().alias("size"))
    sized = materialize(docs.select(*marks, groups.alias("members")))
    sets = sized.groupBy("set").agg(F.sum("size").alias("size"), F.first("members").alias("members")).collect()
    members = {r["set"]: r["members"] or [] for r in sets}
    supply = {r["set"]: r["size"] for r in sets}
    sizes: dict[str | None, int] = defaultdict(int)
    for name, own in members.items():
        for source in own:
            sizes[source] += supply[name]
    target = quotas(sizes, epochs * sum(supply.values()), weights)
    used = cheapest_flow(supply, members, target)
    whole = {k: used[k] // v if v else 0 for k, v in supply.items()}
    chosen = bands(sized.select("set", "place", "size"), {k: used[k] - whole[k] * v for k, v in supply.items()})
    plan = spark.createDataFrame(
        [(k, whole[k], chosen[k], sizes[m[0]] if m else 0, target[m[0]] if m else 0.0) for k, m in members.items()],
        "set string, whole int, bands array<struct<from: long, to: long, most: long>>, source_size long, target double")
    taken = F.exists("bands", lambda b: (F.col("place") >= b["from"]) & (F.col("place") < b["to"]) & (F.col("size") <= b["most"]))
    rows = docs.select(F.struct(*columns_but(docs, "mix")).alias("row"), *marks)
    return rows.join(F.broadcast(plan), "set").withColumn("mix", F.struct(
        "size", "source_size", "target", (F.col("whole") + taken.cast("int")).alias("copies"))).select("row.*", "mix")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each once, with the number of its ``copies``.

    Columns of the input named copies or mix are left out.
    """
    return mix(docs, **options).where("mix.copies > 0").select(*columns_but(docs, "copies", "mix"), "mix.copies")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    out = mix(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
    return out.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
