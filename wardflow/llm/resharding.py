"""Move documents from an old set of shards to a new one with the fewest bytes moved.

Each old shard is cut into blocks by a hash of the document id. The sizes of the blocks, a fixed
number however large the data, are all that the plan needs. A minimum-cost flow from the old
shards' sizes to the new shards' capacities says how many bytes go where; whole blocks then
follow it. Only shards that gain or lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.llm.staging import new_folder

#: Blocks in each old shard; new shards come out equal to within about one small block.
BLOCKS = 256
ROW_BYTES = 16


def min_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts ``flow[i][j]`` that empty every supply within the capacities at the least total
    cost, by successive cheapest paths. The capacities must hold all supplies."""
    flow = [[0] * len(capacity) for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        i0 = next(i for i, x in enumerate(left) if x)
        price, via, queue = {("s", i0): 0}, {}, [("s", i0)]
        while queue:
            side, k = node = queue.pop(0)
            steps = [(("t", j), cost[k][j]) for j in range(len(capacity))] if side == "s" else [(("s", i), -cost[i][k]) for i in range(len(supply)) if flow[i][k]]
            for to, c in steps:
                if price[node] + c < price.get(to, float("inf")):
                    price[to], via[to] = price[node] + c, node
                    if to not in queue:
                        queue.append(to)
        end = min((("t", j) for j in range(len(capacity)) if room[j] and ("t", j) in price), key=price.get)
        path = [end]
        while path[-1] in via:
            path.append(via[path[-1]])
        path.reverse()
        back = [flow[path[k + 1][1]][path[k][1]] for k in range(1, len(path) - 1, 2)]
        amount = min([left[i0], room[end[1]], *back])
        for a, b in zip(path, path[1:], strict=False):
            if a[0] == "s":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
        left[i0] -= amount
        room[end[1]] -= amount
    return flow


def place_blocks(blocks: dict[tuple[int, int], int], n_new: int) -> dict[tuple[int, int], int]:
    """New shard of every block ``(old shard, number)`` of the given size in bytes."""
    n_old = 1 + max((shard for shard, _ in blocks), default=-1)
    supply = [0] * n_old
    for (shard, _), size in blocks.items():
        supply[shard] += size
    capacity = [(sum(supply) + n_new - 1 - j) // n_new for j in range(n_new)]
    flow = min_cost_flow(supply, capacity, [[int(i != j) for j in range(n_new)] for i in range(n_old)])
    to, load, of = {}, [0] * n_new, defaultdict(set)
    for (shard, number), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        j = max(range(n_new), key=lambda j: (flow[shard][j], j == shard))
        flow[shard][j] -= size
        load[j] += size
        to[shard, number] = j
        of[j].add((size, shard, number))
    while True:  # whole blocks leave small differences; each move below makes the shards more equal
        high, low = load.index(max(load)), load.index(min(load))
        fit = [b for b in of[high] if 0 < b[0] < load[high] - load[low]]
        if not fit:
            return to
        block = min(fit, key=lambda b: (abs(2 * b[0] - load[high] + load[low]), b))
        of[high].remove(block)
        of[low].add(block)
        to[block[1:]] = low
        load[high] -= block[0]
        load[low] += block[0]


def reshard(docs: DataFrame, old_shard: Column, n_new: int) -> DataFrame:
    """Documents in ``n_new`` shards of nearly equal bytes, written and read back.

    ``docs`` has doc_id (integer, unique, not null) and text; a document counts its UTF-8 bytes
    (null: none) plus ``ROW_BYTES``. ``old_shard`` is its present shard, from 0. The result has
    doc_id, text, ``shard`` and ``slot`` (its place in the shard, from 0 without gaps); other
    columns are left out. A text larger than a shard's share makes its shard larger than others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", old_shard.cast("int").alias("old"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(BLOCKS)).cast("int"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    counts = rows.groupBy("old", "block").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    to = place_blocks({(r["old"], r["block"]): r["bytes"] for r in counts}, n_new)
    plan, filled = [], [0] * n_new
    for r in sorted(counts, key=lambda r: (r["old"], r["block"])):
        shard = to[r["old"], r["block"]]
        plan.append((r["old"], r["block"], shard, filled[shard]))
        filled[shard] += r["rows"]
    moved = {x for old, _, shard, _ in plan if old != shard for x in (old, shard)}
    plan = spark.createDataFrame(plan, "old int, block int, shard int, begins long")
    placed = rows.join(F.broadcast(plan), ["old", "block"]).repartitionByRange("shard", "old", "block")
    order = Window.partitionBy("shard", "old", "block").orderBy("doc_id")
    placed = placed.withColumn("slot", F.col("begins") + F.row_number().over(order) - 1).select("doc_id", "text", "slot", "shard")
    changed = F.col("shard").isin(sorted(moved)) if moved else F.lit(False)
    folder = new_folder(spark, "shards")
    placed.where(changed).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(placed.schema).parquet(folder)
    return written if moved.issuperset(range(n_new)) else written.unionByName(placed.where(~changed))
