"""A Merkle manifest of a dataset, and the proof of each row against it.

Every row has a digest. The digests of each group, in order, are hashed in runs of eight,
those hashes again, and so on up to one digest; the groups' digests are hashed likewise up
to the root. The levels are stored as node rows that name their parents. A recursive query
then climbs from every row to the root: it appends the siblings it meets, which are the
row's proof, and folds the row's present digest with them. The root comes out only if the
row is unchanged.

Eight rows of one run share their way from its node on, so they climb together, each with a
folded digest of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

RUN = 8
# Family of the nodes above the groups' own digests; those of a group start with "=".
ABOVE = "/"


def row_digest(*values: Column) -> Column:
    """SHA-256 of all values, each with its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, a row's place from 0 in its ``family``, and ``size``, the family's rows.

    The rows are sorted over all tasks. A place is the number of rows of the family in
    earlier tasks plus the place in the task, so no family has to fit into one.
    """
    keys = ["family", *order]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(
        rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
        .withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    )
    parts = rows.groupBy("task", "family").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    # A family has one row for each task here.
    of_family = Window.partitionBy("family").orderBy("task")
    parts = parts.select(
        "task", "family",
        (F.sum("n").over(of_family) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("family")).alias("size"),
    )
    return rows.join(parts, ["task", "family"]).withColumn("index", F.col("at") + F.col("shift")).drop(
        "task", "at", "shift"
    )


def _id(level: Column, index: Column) -> Column:
    return F.concat_ws(":", level, index, "family")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above some nodes, up to one node for each family.

    Nodes have ``family``, ``level``, ``index``, ``size`` (nodes of the family on the level)
    and ``digest``; those above also have ``children``, the digests of their run.
    """
    levels = []
    while True:
        runs = nodes.where("size > 1").groupBy(
            "family", (F.col("level") + 1).alias("level"), F.expr(f"index div {RUN}").alias("index"),
            F.ceil(F.col("size") / RUN).alias("size"),
        )
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = runs.agg(run.getField("digest").alias("children"))
        nodes = materialize(nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


# The levels above the first, from a run's node to the root. Digests travel as bytes.
CLIMB_SQL = """
WITH RECURSIVE climb (run, parent, place, folded, siblings, subroot) AS (
  SELECT run, parent, place, folded, siblings, subroot FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, n.place,
         transform(c.folded, f -> unhex(sha2(concat(
           array_join(slice(n.children, 1, c.place), ''), lower(hex(f)),
           array_join(slice(n.children, c.place + 2, size(n.children)), '')), 256))),
         concat(c.siblings, unhex(concat(
           array_join(slice(n.children, 1, c.place), ''),
           array_join(slice(n.children, c.place + 2, size(n.children)), '')))),
         coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {nodes} n ON c.parent = n.id
)
SELECT run, folded, siblings, subroot FROM climb WHERE parent IS NULL LIMIT ALL
"""


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", current: str = "current") -> DataFrame:
    """Climb from every row to the root of the manifest.

    ``leaf`` is a row's digest in the manifest, ``current`` its digest now. Rows are ordered
    by ``order`` within their ``group`` (null is a group, and the first); equal ones by their
    digests. Returns ``order``, ``leaf``, ``subroot`` (the group's digest), ``root``,
    ``proof_sha256`` (the hash of all siblings from the row's run up to the root),
    ``folded_root`` (the root that ``current`` leads to) and ``verified``.
    """
    leaves = _numbered(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("family"),
            F.col(order).alias("key"), F.col(leaf).alias("leaf"), F.col(current).alias("current"),
        ),
        ["key", "leaf", "current"],
    )
    members = F.array_sort(F.collect_list(F.struct("index", "key", "leaf", "current")))
    leaf_digests = F.col("members.leaf")
    first = materialize(
        leaves.groupBy("family", F.expr(f"index div {RUN}").alias("run"), "size").agg(members.alias("members"))
        .select(
            "family", F.lit(1).alias("level"), F.col("run").alias("index"), F.ceil(F.col("size") / RUN).alias("size"),
            # The only row of a group is the group's digest itself.
            F.when(F.col("size") == 1, leaf_digests[0]).otherwise(F.sha2(F.array_join(leaf_digests, ""), 256)).alias("digest"),
            "members",
        )
    )
    levels = [first.withColumn("children", leaf_digests).drop("members"), *_levels(first)]
    columns = ["family", "level", "index", "size", "digest", "children"]
    nodes = levels[0].select(*columns)
    for level in levels[1:]:
        nodes = nodes.union(level.select(*columns))
    groups = materialize(
        _numbered(nodes.where("size = 1").select(F.lit(ABOVE).alias("family"), F.col("family").alias("of"), "digest"), ["of"])
    )
    above = _levels(groups.withColumn("level", F.lit(0)))
    top = (above[-1] if above else groups).select("digest").first()
    root = F.lit(top.digest if top else None).cast("string")

    def linked(frame: DataFrame) -> DataFrame:
        return frame.withColumn("id", _id(F.col("level"), F.col("index"))).withColumn(
            "parent", F.when(F.col("size") > 1, _id(F.col("level") + 1, F.expr(f"index div {RUN}")))
        ).withColumn("place", (F.col("index") % RUN).cast("int")).withColumn("subroot", F.lit(None).cast("string"))

    tops = linked(groups.withColumn("level", F.lit(0))).select(
        F.col("of").alias("family"), F.col("parent").alias("above"), F.col("place").alias("place_above")
    )
    own = linked(nodes.where("size > 1")).union(
        linked(nodes.where("size = 1")).join(tops, "family").withColumns(
            {"parent": F.col("above"), "place": F.col("place_above"), "subroot": F.col("digest")}
        ).drop("above", "place_above")
    )
    for level in above:
        own = own.union(linked(level.select(*columns)))
    stored = materialize(own.select("id", "parent", "place", "subroot", "children"))

    alone = (F.size("members") == 1) & (F.col("size") == 1)
    with_current = F.transform(
        "members",
        lambda m, i: F.sha2(F.concat(
            F.array_join(F.slice(leaf_digests, 1, i), ""), m["current"],
            F.array_join(F.slice(leaf_digests, i + 2, F.size("members")), ""),
        ), 256),
    )
    runs = first.select(
        _id(F.col("level"), F.col("index")).alias("id"), "members",
        F.transform(F.when(alone, F.col("members.current")).otherwise(with_current), F.unhex).alias("folded"),
    )
    start = runs.join(stored, "id").select(
        F.col("id").alias("run"), "parent", "place", "folded", F.lit(b"").alias("siblings"), "subroot"
    )
    climbed = rows.sparkSession.sql(CLIMB_SQL, runs=start, nodes=stored)

    own = F.array_join(F.concat(F.slice("leaves", 1, F.col("i")), F.slice("leaves", F.col("i") + 2, F.size("leaves"))), "")
    return (
        climbed.join(runs.select(F.col("id").alias("run"), "members"), "run")
        .select("folded", "siblings", "subroot", F.col("members.leaf").alias("leaves"), F.posexplode("members").alias("i", "m"))
        .select(
            F.col("m.key").alias(order), F.col("m.leaf").alias("leaf"), "subroot", root.alias("root"),
            F.sha2(F.concat(own, F.lower(F.hex("siblings"))), 256).alias("proof_sha256"),
            F.lower(F.hex(F.get("folded", F.col("i")))).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
