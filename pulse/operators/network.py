"""Who writes to whom in the messenger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import as_date, time_between
from pulse.functions.numbers import ratio
from pulse.functions.storage import store


def messenger_network(messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Each user's contacts, how many of them write back, and their triangles of contacts.

    Every message up to ``as_of`` counts, but none to oneself.  Two users are contacts if
    either wrote to the other.
    """
    wanted = time_between(F.col("time"), None, as_date(as_of)) & (F.col("user_id") != F.col("receiver_id"))
    sent = messages.where(wanted).select(F.col("user_id").alias("a"), F.col("receiver_id").alias("b")).distinct()
    # Each pair of contacts once, the smaller id first, with who wrote.
    forth = F.col("a") < F.col("b")
    pairs = store(
        sent.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(
            F.max(forth).alias("low_wrote"), F.max(~forth).alias("high_wrote")
        )
    )
    both = F.col("low_wrote") & F.col("high_wrote")

    def side(user: str, wrote: str, got: str):
        return F.struct(
            F.col(user).alias("user_id"), F.col(wrote).alias("wrote"), F.col(got).alias("got"), both.alias("both")
        )

    contacts = pairs.select(
        F.inline(F.array(side("low", "low_wrote", "high_wrote"), side("high", "high_wrote", "low_wrote")))
    )
    users = contacts.groupBy("user_id").agg(
        F.count_if("wrote").alias("sent_to"),
        F.count_if("got").alias("received_from"),
        F.count_if("both").alias("mutual"),
    )
    found = triangles(pairs.select("low", "high"))
    return users.join(found, "user_id", "left").select(
        "user_id",
        "sent_to",
        "received_from",
        "mutual",
        ratio(F.col("mutual"), F.col("sent_to")).alias("reciprocity"),
        F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"),
    )


def triangles(pairs: DataFrame) -> DataFrame:
    """``(user_id, triangles)`` of an undirected graph, for users who are in any.

    ``pairs`` has two columns of ids, each link once.  Links point from the end with fewer
    links to the one with more.  Then no user has more than the square root of twice the
    number of links to follow, however many there are to an official account, and each
    triangle is found once, from its least connected corner.
    """
    a, b = pairs.columns
    ends = pairs.select(F.explode(F.array(a, b)).alias("user")).groupBy("user").agg(F.count("*").alias("links"))
    rank = F.struct("links", "user")
    ranked = (
        pairs.join(ends.select(F.col("user").alias(a), rank.alias("rank_a")), a)
        .join(ends.select(F.col("user").alias(b), rank.alias("rank_b")), b)
        .select(F.least("rank_a", "rank_b").alias("near"), F.greatest("rank_a", "rank_b").alias("far"))
    )
    links = store(ranked)
    one, other = links.toDF("near", "x"), links.toDF("near", "y")
    corners = one.join(other, "near").where(F.col("x") < F.col("y"))
    closed = corners.join(links.toDF("x", "y"), ["x", "y"], "left_semi")
    users = F.explode(F.array("near.user", "x.user", "y.user")).alias("user_id")
    return closed.select(users).groupBy("user_id").agg(F.count("*").alias("triangles"))


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
MESSENGER_NETWORK_SQL = """
WITH sent AS (
    SELECT DISTINCT user_id AS a, receiver_id AS b FROM message_actions
    WHERE time IS NOT NULL AND CAST(time AS DATE) <= DATE '{as_of}' AND user_id <> receiver_id
),
contacts AS (SELECT a, b FROM sent UNION SELECT b, a FROM sent),
users AS (SELECT DISTINCT a AS user_id FROM contacts),
corners AS (
    SELECT x.a AS user_id, count(*) AS triangles
    FROM contacts AS x JOIN contacts AS y ON y.a = x.a AND x.b < y.b JOIN contacts AS z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
),
written AS (SELECT a AS user_id, count(*) AS n FROM sent GROUP BY a),
got AS (SELECT b AS user_id, count(*) AS n FROM sent GROUP BY b),
answered AS (SELECT s.a AS user_id, count(*) AS n FROM sent AS s JOIN sent AS r ON r.a = s.b AND r.b = s.a GROUP BY s.a)
SELECT user_id, coalesce(w.n, 0) AS sent_to, coalesce(g.n, 0) AS received_from, coalesce(m.n, 0) AS mutual,
       CAST(coalesce(m.n, 0) AS DOUBLE) / nullif(w.n, 0) AS reciprocity, coalesce(c.triangles, 0) AS triangles
FROM users LEFT JOIN written AS w USING (user_id) LEFT JOIN got AS g USING (user_id)
LEFT JOIN answered AS m USING (user_id) LEFT JOIN corners AS c USING (user_id)
"""
