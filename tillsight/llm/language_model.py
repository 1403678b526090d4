"""Maximum-entropy language model with class-factored softmax.

The probability of a token is that of its class given the tokens before it,
times that of the token within its class. The first factor is a softmax over
weights of features: the last token, the last two together, and the
second and third last on their own (skips). The second is a softmax over the same
features, taken in steps down a tree of the class's frequent tokens; rare tokens
share one place in it by their training counts. Every softmax starts from
training counts. Classes are found from which word endings follow which.

Every feature has its own weights, one for each class that followed it in the
training texts. They are kept in a table that grows with the corpus. Texts are
dealt to parts; each part asks the table for the weights of its own features,
follows the gradient over its texts, and the results are averaged by how often
each feature was seen. The table is cut into buckets by feature, and what parts
and buckets exchange is packed into arrays. Nothing that grows with the corpus
reaches the driver; counts of rare tokens are joined, and only the most frequent
ones, up to a fixed number, are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import lower_words, slices
from tillsight.llm.columns import text_of
from tillsight.session import materialize

CLASSES = 32
ENDINGS = 1024
ROUNDS = 3
RATE = 0.3
BATCH = 1 << 15
# A node of the token tree holds so many tokens and so many further nodes.
LEAVES = 16
BRANCHES = 15
# Texts are dealt to parts, and features to buckets, of about this many tokens.
PART_TOKENS = 1 << 17
BUCKET_TOKENS = 1 << 21
# At most this many tokens are frequent, and their counts known to every task.
FREQUENT = 1 << 18
FOLDS = 7
HELD_OUT_FOLD = 2


@dataclass
class Tokens:
    """Token hashes and endings of some texts, an end token after each."""

    hashes: np.ndarray
    endings: np.ndarray
    starts: np.ndarray

    @property
    def place(self) -> np.ndarray:
        """Position of each token in its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.starts[:-1], np.diff(self.starts))


def tokens_of(texts: pa.Array) -> Tokens:
    """Words have a non-empty ending, hashed to 1 and up; the end token has ending 0."""
    words, starts = lower_words(texts)
    coded = words.cast(pa.binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct, repeat(0)), np.uint64, len(distinct)
    ).view(np.int64)
    endings = np.fromiter(
        (crc32(w[-3:]) % (ENDINGS - 1) + 1 for w in distinct), np.int64, len(distinct)
    )
    codes = coded.indices.to_numpy()
    return Tokens(
        np.insert(hashes[codes], starts[1:], np.int64(0)),
        np.insert(endings[codes], starts[1:], 0),
        starts + np.arange(len(starts)),
    )


def features_of(tokens: Tokens) -> np.ndarray:
    """Hashes of the features of every token's context, one row per kind."""
    place = tokens.place
    last = []
    for distance in (1, 2, 3):
        shifted = np.zeros(len(place), np.uint64)
        shifted[distance:] = tokens.hashes[:-distance].view(np.uint64) if len(place) > distance else 0
        last.append(np.where(place >= distance, shifted, np.uint64(distance)))
    one, two, three = last
    kinds = (one, one * np.uint64(0x9E3779B97F4A7C15) + two, two, three)
    mixed = [
        (k ^ (k >> np.uint64(32)) ^ np.uint64(number << 60)) * np.uint64(0xD6E8FEB86659FD93)
        for number, k in enumerate(kinds)
    ]
    return np.stack(mixed)


@dataclass
class TokenTree:
    """Node 0 chooses the class; node 1 + c is the first of class c.

    ``tokens`` are the frequent ones in order, with their ``counts`` and places.
    The last place of a class's first node stands for all its rare tokens.
    """

    classes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    nodes: np.ndarray
    places: np.ndarray
    parents: np.ndarray
    parent_places: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, classes, class_sizes, tokens, counts, endings) -> TokenTree:
        own = classes[endings]
        order = np.lexsort((tokens, -counts, own))
        per_class = np.bincount(own, minlength=CLASSES)
        rank = np.empty(len(own), np.int64)
        rank[order] = np.arange(len(own)) - np.repeat(np.cumsum(per_class) - per_class, per_class)
        further = np.maximum(-(-per_class // LEAVES) - 1, 0)
        offset = 1 + CLASSES + np.cumsum(further) - further

        def node(of_class, number):
            return np.where(number == 0, 1 + of_class, offset[of_class] + number - 1)

        of_class = np.repeat(np.arange(CLASSES), further)
        number = np.arange(len(of_class)) + 1 + CLASSES - offset[of_class]
        parents = np.concatenate([np.zeros(1 + CLASSES, np.int64), node(of_class, number // BRANCHES)])
        places = np.concatenate([[0], np.arange(CLASSES), LEAVES + number % BRANCHES])
        nodes = node(own, rank // LEAVES)
        sizes = np.zeros((len(parents), CLASSES))
        sizes[nodes, rank % LEAVES] = counts + 1
        for k in range(len(parents) - 1, CLASSES, -1):
            sizes[parents[k], places[k]] += sizes[k].sum()
        sizes[1 : 1 + CLASSES, -1] = class_sizes - sizes[1 : 1 + CLASSES].sum(axis=1)
        sizes[0] = class_sizes
        shares = np.log(np.maximum(sizes, 1e-9) / sizes.sum(axis=1, keepdims=True))
        return cls(
            classes, tokens, counts, nodes, rank % LEAVES, parents, places, shares.astype(np.float32)
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are frequent tokens, and their numbers."""
        if not len(self.tokens):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
        return self.tokens[at] == hashes, at

    def choices(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every choice on the way to each token: features, node, place and token number."""
        found, at = self.find(tokens.hashes)
        node = 1 + self.classes[tokens.endings]
        place = np.full(len(node), CLASSES - 1)
        node[found], place[found] = self.nodes[at[found]], self.places[at[found]]
        number, steps = np.arange(len(node)), []
        while len(node):
            steps.append((node, place, number))
            below = node > 0
            node, number = node[below], number[below]
            node, place = self.parents[node], self.parent_places[node]
        if not steps:
            steps.append((node, place, number))
        node, place, number = (np.concatenate(column) for column in zip(*steps))
        mark = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return features_of(tokens)[:, number] ^ mark, node, place, number


def class_log_odds(weights: np.ndarray, features: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Natural logarithm of every outcome's probability, one row per choice."""
    scores = weights[features[0]] + shares
    for kind in features[1:]:
        scores += weights[kind]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def follow_gradient(
    weights: np.ndarray,
    pace: np.ndarray,
    followed: np.ndarray,
    features: np.ndarray,
    shares: np.ndarray,
    classes: np.ndarray,
) -> None:
    """One step on a batch of tokens; ``pace`` slows features that moved far already.

    Only weights of classes that ``followed`` a feature move.
    """
    slope = np.exp(class_log_odds(weights, features, shares))
    slope[np.arange(len(classes)), classes] -= 1
    for kind in features:
        order = np.argsort(kind, kind="stable")
        rows, first = np.unique(kind[order], return_index=True)
        total = np.add.reduceat(slope[order], first, axis=0)
        pace[rows] += np.square(total).mean(axis=1)
        weights[rows] -= followed[rows] * (RATE * total / np.sqrt(pace[rows])[:, None])


def group_endings(follows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Class of each ending, from how often each ending follows each other one.

    The end token's ending has a class of its own.
    """
    shares = np.sqrt(follows / np.maximum(follows.sum(axis=1, keepdims=True), 1))
    shares -= np.average(shares, axis=0, weights=sizes + 1e-9)
    left, scale, _ = np.linalg.svd(shares * np.sqrt(sizes)[:, None], full_matrices=False)
    points = left[:, :16] * scale[:16] / np.sqrt(np.maximum(sizes, 1))[:, None]
    centres = points[np.argsort(-sizes, kind="stable")[: CLASSES - 1]]
    for _ in range(20):
        distance = np.square(points[:, None] - centres).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for number in range(len(centres)):
            mine = nearest == number
            if sizes[mine].sum() > 0:
                centres[number] = np.average(points[mine], axis=0, weights=sizes[mine])
    nearest[0] = CLASSES - 1
    return nearest


def _texts(docs: DataFrame) -> DataFrame:
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_of().alias("text"),
        (fold == HELD_OUT_FOLD).alias("held_out"),
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens with their counts, and pairs of endings (previous, own) with theirs."""
    pairs = np.zeros(ENDINGS * ENDINGS, np.int64)
    for part in slices(batches):
        tokens = tokens_of(part["text"])
        values, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
        yield _counted(values, tokens.endings[first], counts)
        after = tokens.place > 0
        before = np.roll(tokens.endings, 1)
        pairs += np.bincount((tokens.endings * ENDINGS + before)[after], minlength=len(pairs))
    seen = np.flatnonzero(pairs)
    yield _counted(seen, np.full(len(seen), -1), pairs[seen])


def _counted(token: np.ndarray, ending: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(token), pa.array(ending.astype(np.int32)), pa.array(count)]
    return pa.record_batch(arrays, ["token", "ending", "n"])


@dataclass
class PartFeatures:
    """The distinct features of a part's tokens in order, and where each bucket's start."""

    distinct: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, buckets: int) -> PartFeatures:
        distinct, numbers = np.unique(features, return_inverse=True)
        # Buckets are ranges of hashes, so each is a slice of the ordered features.
        bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        starts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        return cls(distinct, numbers.reshape(features.shape), starts)

    def weights(self, replies: pa.Table) -> np.ndarray:
        """One row of weights per distinct feature; unknown ones are 0."""
        found = np.zeros((len(self.distinct), CLASSES), np.float32)
        for row in replies.to_pylist():
            at = np.frombuffer(row["places"], np.int32) + self.starts[row["bucket"]]
            found[at, np.frombuffer(row["classes"], np.uint8)] = np.frombuffer(
                row["weights"], np.float32
            )
        return found


REQUESTS = "part long, bucket int, features binary"
REPLIES = "part long, bucket int, places binary, classes binary, weights binary"
MOVED = "bucket int, features binary, classes binary, seen binary, weights binary"
WEIGHTS = "bucket int, features binary, classes binary, weights binary"


def _table(rows: list[dict], columns: str) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in columns.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def _tokens_in(texts: pa.Table) -> Tokens:
    return tokens_of(texts["text"].combine_chunks())


def _weights_for(texts: DataFrame, table: DataFrame, tree, buckets: int) -> DataFrame:
    """The table's weights of every part's features."""

    def ask(texts: pa.Table) -> pa.Table:
        own = PartFeatures.of(tree.value.choices(_tokens_in(texts))[0], buckets)
        part = texts["part"][0].as_py()
        cuts = enumerate(zip(own.starts, own.starts[1:]))
        return _table(
            [
                {"part": part, "bucket": bucket, "features": own.distinct[start:end].tobytes()}
                for bucket, (start, end) in cuts
                if end > start
            ],
            REQUESTS,
        )

    def answer(requests: pa.Table, table: pa.Table) -> pa.Table:
        replies = []
        for known in table.to_pylist():
            features = np.frombuffer(known["features"], np.uint64)
            classes = np.frombuffer(known["classes"], np.uint8)
            weights = np.frombuffer(known["weights"], np.float32)
            for request in requests.to_pylist():
                wanted = np.frombuffer(request["features"], np.uint64)
                first = np.searchsorted(features, wanted)
                count = np.searchsorted(features, wanted, side="right") - first
                places = np.repeat(np.arange(len(wanted), dtype=np.int32), count)
                at = np.arange(len(places)) + np.repeat(first - np.cumsum(count) + count, count)
                replies.append(
                    {
                        "part": request["part"],
                        "bucket": request["bucket"],
                        "places": places.tobytes(),
                        "classes": classes[at].tobytes(),
                        "weights": weights[at].tobytes(),
                    }
                )
        return _table(replies, REPLIES)

    requests = texts.select("part", "text").groupBy("part").applyInArrow(ask, REQUESTS)
    return requests.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(answer, REPLIES)


def _trainer(tree, buckets: int):
    """Function that trains on a part's texts and returns the weights it moved."""

    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _table([], MOVED)
        features, node, target, _ = tree.value.choices(_tokens_in(texts))
        own = PartFeatures.of(features, buckets)
        weights = own.weights(replies)
        followed = weights != 0
        for kind in own.numbers:
            followed[kind, target] = True
        pace = np.ones(len(weights), np.float32)
        for start in range(0, len(target), BATCH):
            batch = slice(start, start + BATCH)
            shares = tree.value.shares[node[batch]]
            follow_gradient(weights, pace, followed, own.numbers[:, batch], shares, target[batch])
        seen = np.bincount(own.numbers.ravel(), minlength=len(weights)).astype(np.int32)
        feature, number = np.nonzero(followed)
        cuts = np.searchsorted(feature, own.starts)
        moved = []
        for bucket, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if end > start:
                rows, columns = feature[start:end], number[start:end]
                moved.append(
                    {
                        "bucket": bucket,
                        "features": own.distinct[rows].tobytes(),
                        "classes": columns.astype(np.uint8).tobytes(),
                        "seen": seen[rows].tobytes(),
                        "weights": weights[rows, columns].tobytes(),
                    }
                )
        return _table(moved, MOVED)

    return run


def average_weights(moved: pa.Table, before: pa.Table) -> pa.Table:
    """A bucket's weights: means over the parts that saw a feature, by how often
    they did, and the weights from ``before`` of features that none saw."""

    def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), kind)

    bucket = (moved if moved.num_rows else before)["bucket"][0].as_py()
    features, classes = joined(moved, "features", np.uint64), joined(moved, "classes", np.uint8)
    seen, weights = joined(moved, "seen", np.int32), joined(moved, "weights", np.float32)
    # A part's entries of a feature follow each other; the first stands for the part.
    first = np.ones(len(features), bool)
    first[1:] = features[1:] != features[:-1]
    sizes = [len(c) for c in moved["classes"].to_pylist()]
    first[np.cumsum([0, *sizes])[:-1]] = True
    distinct, number = np.unique(features, return_inverse=True)
    total = np.bincount(number[first], seen[first], len(distinct))
    pairs, place = np.unique(number * CLASSES + classes, return_inverse=True)
    mean = np.bincount(place, weights * seen.astype(float), len(pairs)) / total[pairs // CLASSES]

    old = joined(before, "features", np.uint64)
    unseen = ~np.isin(old, distinct)
    features = np.concatenate([distinct[pairs // CLASSES], old[unseen]])
    classes = np.concatenate([pairs % CLASSES, joined(before, "classes", np.uint8)[unseen]])
    weights = np.concatenate([mean, joined(before, "weights", np.float32)[unseen]])
    order = np.argsort(features, kind="stable")
    row = {
        "bucket": bucket,
        "features": features[order].tobytes(),
        "classes": classes[order].astype(np.uint8).tobytes(),
        "weights": weights[order].astype(np.float32).tobytes(),
    }
    return _table([row], WEIGHTS)


def train_weights(texts: DataFrame, tree, buckets: int) -> DataFrame:
    """Weights after ``ROUNDS`` averaged steps, each over its share of all texts."""
    spark = texts.sparkSession
    train = _trainer(tree, buckets)
    table = spark.createDataFrame([], WEIGHTS)
    for number in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number)
        share = share.select("part", "text")
        # There is nothing to ask for before the first step.
        known = _weights_for(share, table, tree, buckets) if number else None
        replies = spark.createDataFrame([], REPLIES) if known is None else known
        moved = share.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(train, MOVED)
        table = moved.groupBy("bucket").cogroup(table.groupBy("bucket"))
        table = materialize(table.applyInArrow(average_weights, WEIGHTS), "feature-weights")
    return table


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, counts and endings above the lowest limit that at most ``FREQUENT`` tokens pass."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    total, limit = 0, None
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        limit = row["step"]
    if limit is None:
        return (np.empty(0, np.int64),) * 3
    table = counts.where(step >= limit).toPandas().sort_values("token")
    return tuple(table[name].to_numpy(np.int64) for name in ("token", "n", "ending"))


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (unigram model) and score (this model), both log10.

    The model learns from the rows that are not held out. A null or empty text
    is an end token only. Rows that repeat a doc_id are scored each for itself;
    a null doc_id counts as the empty text when folds are dealt. If there is
    nothing to learn from, every token is unknown.
    """
    texts = _texts(docs)
    training = texts.where("not held_out")
    counted = (
        training.select("text")
        .mapInArrow(_count, "token long, ending int, n long")
        .groupBy("token", "ending")
        .agg(F.sum("n").alias("n"))
    )
    counted = materialize(counted, "token-counts")
    counts = counted.where("ending >= 0")
    follows = np.zeros(ENDINGS * ENDINGS)
    pairs = counted.where("ending = -1").toPandas()
    follows[pairs["token"].to_numpy(np.int64)] = pairs["n"]
    per_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, kinds = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    tokens[per_ending["ending"].to_numpy(np.int64)] = per_ending["n"]
    kinds[per_ending["ending"].to_numpy(np.int64)] = per_ending["v"]
    classes = group_endings(follows.reshape(ENDINGS, ENDINGS), tokens.astype(float))
    in_class = np.bincount(classes, tokens + kinds, CLASSES) + 1
    n_train, n_kinds = int(tokens.sum()), int(kinds.sum())
    buckets = n_train // BUCKET_TOKENS + 1

    def dealt(texts: DataFrame, parts: int) -> DataFrame:
        return texts.withColumn("part", F.pmod(F.xxhash64("text", "doc_id"), F.lit(parts)).cast("long"))

    # A round trains on its share of the texts only, so its parts are fewer.
    parts = n_train // PART_TOKENS + 1
    context = docs.sparkSession.sparkContext
    model = context.broadcast(TokenTree.of(classes, in_class, *_frequent(counts)))
    weights = train_weights(dealt(training, parts // ROUNDS + 1), model, buckets)
    texts = dealt(texts, parts * FOLDS // (FOLDS - 1) + 1)

    def run(part: pa.Table, replies: pa.Table) -> pa.Table:
        tree, tokens = model.value, _tokens_in(part)
        features, node, target, number = tree.choices(tokens)
        own = PartFeatures.of(features, buckets)
        weights = own.weights(replies)
        odds = np.empty(len(target))
        for start in range(0, len(target), BATCH):
            batch = slice(start, start + BATCH)
            rows = class_log_odds(weights, own.numbers[:, batch], tree.shares[node[batch]])
            odds[batch] = rows[np.arange(len(rows)), target[batch]]
        scores = np.bincount(number, odds, len(tokens.hashes)) / np.log(10)
        found, at = tree.find(tokens.hashes)
        log_counts = np.zeros(len(found))
        log_counts[found] = np.log10(tree.counts[at[found]] + 1)
        # Counts are added to the score below; only those of rare tokens belong to it.
        rare_size = np.log10(in_class) + tree.shares[1 : 1 + CLASSES, -1] / np.log(10)
        scores -= np.where(found, log_counts, rare_size[tree.classes[tokens.endings]])
        first = tokens.starts[:-1]
        rare_ends = np.concatenate([[0], np.cumsum(~found)])[tokens.starts]
        return pa.table(
            {
                "doc_id": part["doc_id"],
                "held_out": part["held_out"],
                "n_tokens": np.diff(tokens.starts),
                "n_frequent": np.add.reduceat(found.astype(np.int64), first),
                "log_counts": np.add.reduceat(log_counts, first),
                "class_score": np.add.reduceat(scores, first),
                "rare": pa.ListArray.from_arrays(
                    pa.array(rare_ends.astype(np.int32)), pa.array(tokens.hashes[~found])
                ),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double, "
        "class_score double, rare array<long>"
    )
    replies = _weights_for(texts, weights, model, buckets)
    scored = texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(run, schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.select("token", "n"), "token")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"))
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n_train + n_kinds + 1))).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"),
    )
