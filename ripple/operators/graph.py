"""Reply, subscription and like graphs as edge DataFrames, with PageRank and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.functions.ids import UNKNOWN_AUTHOR
from ripple.functions.sentiment import TextScorer
from ripple.operators.comments import with_scores
from ripple.session import stored


def interaction_graph(comments: DataFrame, scorer: TextScorer | None = None,
                      include_roots: bool = True) -> DataFrame:
    """Who replied to whom: one edge per (comment, parent row) pair.

    ``parent`` is the parent row's author, ``child`` the comment's author,
    with the comment's ``text`` and its sentiment ``textScore`` (NULL outside
    the scored languages).  Every root pairs with itself unless
    ``include_roots=False``; replies whose parent is absent give nothing and
    repeated rows multiply.  Texts are scored before the join, and the parent
    side is only ``(id, author)``.
    """
    children = comments.filter(F.col("parentID").isNotNull())
    if not include_roots:
        children = children.filter(F.col("id") != F.col("parentID"))
    children = with_scores(children.select("parentID", F.col("authorChannelId").alias("child"), "text"),
                           scorer=scorer, sentiment_col="textScore")
    parents = comments.select(F.col("id").alias("parentID"), F.col("authorChannelId").alias("parent"))
    return children.join(parents, "parentID").select("parent", "child", "text", "textScore")


def reply_graph(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """The interaction graph without the self-edge of each thread root."""
    return interaction_graph(comments, scorer, include_roots=False)


def interaction_edge_weights(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """Reply multigraph collapsed to weighted edges: replies, scored, mean score."""
    edges = reply_graph(comments, scorer)
    return edges.groupBy("parent", "child").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count("textScore").alias("scored"),
        F.avg("textScore").alias("avgScore"),
    )


def _known_user_pairs(comments: DataFrame) -> DataFrame:
    """Distinct (parent, child) reply pairs between two different known users."""
    parents = comments.select(F.col("id").alias("parentID"), F.col("authorChannelId").alias("parent"))
    children = comments.filter(F.col("parentID").isNotNull() & (F.col("id") != F.col("parentID"))) \
        .select("parentID", F.col("authorChannelId").alias("child"))
    pairs = children.join(parents, "parentID").select("parent", "child")
    pairs = pairs.filter((F.col("parent") != UNKNOWN_AUTHOR) & (F.col("child") != UNKNOWN_AUTHOR)
                         & (F.col("parent") != F.col("child")))
    return pairs.distinct()


def reply_reciprocity(comments: DataFrame) -> DataFrame:
    """Per user: distinct users replied to, replied by, and both."""
    pairs = _known_user_pairs(comments)
    replied_to = pairs.groupBy(F.col("child").alias("user")).agg(F.count(F.lit(1)).alias("repliedTo"))
    replied_by = pairs.groupBy(F.col("parent").alias("user")).agg(F.count(F.lit(1)).alias("repliedBy"))
    back = pairs.select(F.col("child").alias("parent"), F.col("parent").alias("child"))
    mutual = pairs.join(back, ["parent", "child"]).groupBy(F.col("child").alias("user")) \
        .agg(F.count(F.lit(1)).alias("mutual"))
    users = replied_to.join(replied_by, "user", "full")
    zero = F.lit(0).cast("bigint")
    return users.join(mutual, "user", "left").select(
        "user",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("repliedTo", "repliedBy", "mutual")])


def subscription_graph(subscriptions: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct subscription edges with multiplicity, first time and profile flags.

    The known ids are written first, so that Spark can split the join on a channel with very many edges.
    """
    edges = subscriptions.groupBy("subscriberId", "channelId").agg(
        F.count(F.lit(1)).alias("edges"), F.min("publishedAt").alias("firstAt"))
    known = stored(channels.select(F.col("id")).distinct(), "known-channels")
    subs_known = known.select(F.col("id").alias("subscriberId"), F.lit(True).alias("subscriberKnown"))
    chan_known = known.select(F.col("id").alias("channelId"), F.lit(True).alias("channelKnown"))
    out = edges.join(subs_known, "subscriberId", "left").join(chan_known, "channelId", "left")
    return out.select(
        "subscriberId", "channelId", "edges", "firstAt",
        F.coalesce("subscriberKnown", F.lit(False)).alias("subscriberKnown"),
        F.coalesce("channelKnown", F.lit(False)).alias("channelKnown"),
    )


def mutual_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Unordered channel pairs subscribed both ways: ``a < b`` and ``since``."""
    first = subscriptions.filter(F.col("subscriberId") != F.col("channelId")) \
        .groupBy("subscriberId", "channelId").agg(F.min("publishedAt").alias("firstAt"))
    fwd = first.filter(F.col("subscriberId") < F.col("channelId")).select(
        F.col("subscriberId").alias("a"), F.col("channelId").alias("b"), F.col("firstAt").alias("ab"))
    rev = first.filter(F.col("subscriberId") > F.col("channelId")).select(
        F.col("channelId").alias("a"), F.col("subscriberId").alias("b"), F.col("firstAt").alias("ba"))
    return fwd.join(rev, ["a", "b"]).select("a", "b", F.greatest("ab", "ba").alias("since"))


def like_graph(likes: DataFrame) -> DataFrame:
    """Distinct (user, video) like edges with count and first/last time."""
    return likes.groupBy("userId", "videoId").agg(
        F.count(F.lit(1)).alias("likes"),
        F.min("publishedAt").alias("firstAt"),
        F.max("publishedAt").alias("lastAt"),
    )


def pagerank(edges: DataFrame, nodes: DataFrame | None = None, damping: float = 0.85,
             tol: float = 1e-6, max_iter: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank of a directed graph by power iteration.

    ``edges`` has ``src, dst, weight``; ``nodes`` (column ``id``) defaults to
    every endpoint.  Rank flows along edges in proportion to weight; nodes
    without out-edges spread their rank evenly.  Ranks sum to 1.  Iterates
    until no rank changes by more than ``tol`` of itself, and raises if that takes
    more than ``max_iter`` rounds.

    Nodes without out-edges give every node the same, so ranks are proportional to scores that leave them out: 1 and, by
    weight, ``damping`` times the scores of the nodes that point at a node.

    Nodes are numbered, so each round shuffles numbers instead of ids.  Nodes that nobody points at keep their score and send
    it once, so their edges take no part in the rounds.  Each round's scores are cached and the lineage is cut with a
    reliable checkpoint every ``checkpoint_every`` rounds (in the session's shared checkpoint folder).
    """
    from ripple.session import checkpoint_root

    spark = edges.sparkSession
    checkpoint_root(spark)
    if nodes is None:
        nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    nodes = stored(nodes.select("id").distinct().withColumn("node", F.monotonically_increasing_id()), "nodes")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    source, target = (nodes.select(F.col("id").alias(c), F.col("node").alias(f"_{c}")) for c in ("src", "dst"))
    every = stored(edges.join(out_weight, "src").join(source, "src").join(target, "dst").select(
        F.col("_src").alias("src"), F.col("_dst").alias("dst"), (damping * F.col("weight") / F.col("_out")).alias("share")),
        "links")
    pointed_at = every.select(F.col("dst").alias("src")).distinct()
    links = every.join(pointed_at, "src", "left_semi").checkpoint()
    once = every.join(pointed_at, "src", "left_anti").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("_once"))
    base = nodes.select("node").join(once, "node", "left").select(
        "node", (F.lit(1.0) + F.coalesce("_once", F.lit(0.0))).alias("base")).checkpoint()
    scores = base.select("node", F.col("base").alias("score"))
    for i in range(1, max_iter + 1):
        sent = (links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("share")).alias("_in")))
        new = base.join(sent, "node", "left").select("node", (F.col("base") + F.coalesce("_in", F.lit(0.0))).alias("score"))
        new = new.checkpoint() if i % checkpoint_every == 0 else new.cache()
        delta, total = (new.join(scores.select("node", F.col("score").alias("_old")), "node")
                        .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")), F.sum("score")).first())
        scores.unpersist()
        scores = new
        if delta is None or delta < tol:
            return nodes.join(scores, "node").select("id", (F.col("score") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still change after {max_iter} rounds")


def interaction_pagerank(comments: DataFrame, scorer: TextScorer | None = None) -> DataFrame:
    """PageRank of users on the reply graph: a reply endorses the author replied to.

    Nodes are every known author in a weighted reply edge; edges run from
    replier to parent author, weighted by reply count, self-pairs excluded.
    """
    weights = interaction_edge_weights(comments, scorer).select("parent", "child", "replies")
    weights = weights.filter((F.col("parent") != UNKNOWN_AUTHOR) & (F.col("child") != UNKNOWN_AUTHOR))
    nodes = weights.select(F.col("parent").alias("id")).union(weights.select(F.col("child").alias("id")))
    edges = weights.filter(F.col("parent") != F.col("child")).select(
        F.col("child").alias("src"), F.col("parent").alias("dst"), F.col("replies").cast("double").alias("weight"))
    return pagerank(edges, nodes).select(F.col("id").alias("user"), "rank")


def subscription_pagerank(subscriptions: DataFrame) -> DataFrame:
    """PageRank of channels following subscriber to subscribed channel.

    Every id in either column is a node; distinct pairs of different ids are
    edges of weight 1.
    """
    nodes = subscriptions.select(F.col("subscriberId").alias("id")).union(
        subscriptions.select(F.col("channelId").alias("id")))
    edges = (subscriptions.filter(F.col("subscriberId") != F.col("channelId"))
             .select(F.col("subscriberId").alias("src"), F.col("channelId").alias("dst")).distinct()
             .withColumn("weight", F.lit(1.0)))
    return pagerank(edges, nodes).select(F.col("id").alias("channelId"), "rank")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node id of its undirected component.

    ``edges`` has ``src, dst``.  Alternates the large-star and small-star
    rewrites (Kiveris et al., 2014), which turn every component into a star
    around its minimum in O(log^2 n) rounds, each a few shuffles over the
    edge list.  Returns ``id, component``.
    """
    from ripple.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    e = (edges.filter(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
         .distinct().checkpoint())

    def both_ways(x: DataFrame) -> DataFrame:
        return x.select("u", "v").union(x.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def large_star(x: DataFrame) -> DataFrame:
        adj = both_ways(x)
        m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        out = adj.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
            .filter(F.col("u") != F.col("v")).distinct()

    def small_star(x: DataFrame) -> DataFrame:
        adj = both_ways(x).filter(F.col("v") < F.col("u"))
        m = adj.groupBy("u").agg(F.min("v").alias("m"))
        spokes = adj.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        hub = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
        out = spokes.union(hub)
        return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")) \
            .filter(F.col("u") != F.col("v")).distinct()

    for _ in range(max_rounds):
        nxt = small_star(large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components are not settled after {max_rounds} rounds")
    adj = both_ways(e)
    return adj.groupBy(F.col("u").alias("id")).agg(F.least(F.min("v"), F.first("u")).alias("component"))


def interaction_components(comments: DataFrame) -> DataFrame:
    """Connected communities of known users who replied to one another.

    One row per user with the smallest user id of its component and the
    component's size.
    """
    pairs = _known_user_pairs(comments).select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    labels = connected_components(pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("user"), "component", "size")
