"""Score texts with a hierarchical Pitman-Yor language model.

Every context of preceding words is a restaurant that seats the words seen after it.
A customer who opens a table also enters the restaurant of the next shorter context,
so contexts with the same last words share a parent.  Above the shortest context stand
the word frequencies of the whole training corpus.

All texts learn from all training texts.  Tokens are dealt out by the word before them, so
that a context and all longer ones that end in it are seated by one task.  The shortest
context, which has every word of the corpus, and very frequent ones are split over tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Generator, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import documents, in_fold

# Stands for the end of a text.  No word is empty, so none equals it.
_END = b""
# Pairs of up to so many customers have the weights of all their seatings listed.
_LISTED = 256
_CONCENTRATION = 1.0
# Tokens that a task holds at once, about.
_TASK_TOKENS = 700_000
# Words from this number on are not among the frequent ones.
_FREQUENT = (1 << 16) - 1
# Texts that are looked at to find frequent words and contexts, about.
_SURVEYED = 2000
# Sums of log frequencies travel as whole numbers of such parts, which take less space.
_BASE_STEPS = 1 << 32


@lru_cache(maxsize=8)
def _log_seatings(discount: float) -> np.ndarray:
    """Entry [c, t]: log of the total weight of all ways to seat c customers at t tables."""
    ways = np.full((_LISTED + 1, _LISTED + 1), -np.inf)
    ways[1, 1] = 0.0
    for c in range(1, _LISTED):
        t = np.arange(1, c + 1)
        ways[c + 1, t] = ways[c, t] + np.log(c - discount * t)
        ways[c + 1, 1:c + 2] = np.logaddexp(ways[c + 1, 1:c + 2], ways[c, :c + 1])
    return ways


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float,
                rng: np.random.Generator) -> np.ndarray:
    """Draw each pair's number of tables, with all its customers seated anew.

    t tables have probability in proportion to ``weight ** t`` times the ways to seat the
    customers at them.  Up to ``_LISTED`` customers this is drawn exactly; for more, from
    a binomial distribution with the mean and variance of the saddle point of the ways'
    generating function, whose mean is less than one table off.
    """
    tables = np.minimum(customers, 1)
    log_weight = np.log(np.maximum(weight, 1e-300))
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for c, first, end in zip(sizes, starts, [*starts[1:], len(order)]):
        if not 1 < c <= _LISTED:
            continue
        for start in range(first, end, 1 << 16):
            who = order[start:min(end, start + (1 << 16))]
            log_share = _log_seatings(discount)[c, 1:c + 1] + np.outer(
                log_weight[who], np.arange(1, c + 1))
            share = np.cumsum(np.exp(log_share - log_share.max(1, keepdims=True)), axis=1)
            tables[who] = 1 + (share < rng.random((len(who), 1)) * share[:, -1:]).sum(1)
    many = np.flatnonzero(customers > _LISTED)
    if len(many):
        c, x = customers[many], weight[many]
        low, high = np.zeros(len(many)), np.full(len(many), 1e5)
        for _ in range(60):
            q = (low + high) / 2
            above = np.log(-np.expm1(-q)) + q * (1 - discount) > np.log(c) - log_weight[many]
            low, high = np.where(above, low, q), np.where(above, q, high)
        mean = -x * np.expm1(-q * discount) / discount
        variance = mean - c / (1 + (1 - discount) * np.expm1(np.minimum(q, 700)))
        chance = np.clip(1 - variance / np.maximum(mean, 1e-300), 1e-9, 1.0)
        trials = np.maximum(1, np.rint(mean / chance)).astype(np.int64)
        tables[many] = np.minimum(c, 1 + rng.binomial(trials, np.minimum(1, mean / trials)))
    return tables


class Restaurants:
    """All contexts of one length: for each pair of context and word, its customers and
    the number of tables they sit at."""

    def __init__(self, context: np.ndarray, discount: float, concentration: float):
        self.context = context
        self.discount = discount
        self.concentration = concentration
        self.n_contexts = int(context.max()) + 1 if len(context) else 0

    def seat(self, customers: np.ndarray, tables: np.ndarray | None = None) -> None:
        """Let customers in.  ``tables`` are those of an earlier seating; without them,
        c customers start at about as many as c to the discount."""
        if tables is None:
            tables = np.ceil(customers ** self.discount).astype(np.int64)
        self.customers = customers
        self.in_context = np.bincount(self.context, customers, self.n_contexts)
        self.tables = np.clip(tables, np.minimum(customers, 1), customers)

    def open_share(self) -> np.ndarray:
        """For each context, the weight of opening a new table."""
        return self.concentration + self.discount * np.bincount(
            self.context, self.tables, self.n_contexts)

    def probability(self, above: np.ndarray) -> np.ndarray:
        """Predictive probability of each pair, given its parent's."""
        seated = self.customers - self.discount * self.tables
        return ((seated + self.open_share()[self.context] * above)
                / (self.concentration + self.in_context)[self.context])

    def resample(self, above: np.ndarray, rng: np.random.Generator) -> None:
        """Gibbs sampling: every customer of every pair is seated anew.

        Given a gamma variable for each context, drawn from its number of tables, the
        pairs of a context do not depend on each other and are drawn all at once.
        """
        opening = self.discount * rng.gamma(self.open_share() / self.discount)
        self.tables = draw_tables(self.customers, opening[self.context] * above,
                                  self.discount, rng)


class WordNumbers(dict):
    """A number for each word, the same in every task; up to ``capacity`` are remembered.

    ``frequent`` words have the numbers from 1 on, all others far greater ones.
    """

    def __init__(self, frequent: list[bytes] = (), capacity: int = 300_000):
        self.frequent = {w: i for i, w in enumerate(frequent, 1)}
        super().__init__(self.frequent)
        self.capacity = capacity

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.capacity:
            self.clear()
            self.update(self.frequent)
        number = self[word] = xxhash.xxh3_64_intdigest(word) >> 2 | 1 << 62
        return number

    def of(self, text: str | None) -> np.ndarray:
        words = [*(text or "").encode().lower().split(), _END]
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _in_order(batches: Iterator[pa.RecordBatch], keys: list[str], sample: int
              ) -> tuple[pa.Table | None, np.ndarray, np.random.Generator]:
    """All rows by ``keys``, the keys, and random numbers for these rows and the sample."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None, np.empty((0, 0)), np.random.default_rng(0)
    rows = pa.Table.from_batches(found)
    values = np.array([rows.column(k).to_numpy() for k in keys])
    later, tied = np.zeros(rows.num_rows - 1, bool), np.ones(rows.num_rows - 1, bool)
    for column in values:
        later |= tied & (column[1:] > column[:-1])
        tied &= column[1:] == column[:-1]
    if not (later | tied).all():
        order = np.lexsort(values[::-1])
        rows, values = rows.take(pa.array(order)), values[:, order]
    return rows, values, np.random.default_rng(
        [sample, len(keys), *values[:, 0].view(np.uint64)])


def _seat_contexts(context: list[str], discount: float, sample: int
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seat whole restaurants anew; ``above`` becomes the probability of each pair."""
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, keys, rng = _in_order(batches, [*context, "word_0"], sample)
        if rows is None:
            return
        new = (np.diff(keys[:-1], axis=1, prepend=keys[:-1, :1]) != 0).any(axis=0)
        restaurants = Restaurants(np.cumsum(new), discount, _CONCENTRATION)
        restaurants.seat(rows.column("customers").to_numpy(), rows.column("tables").to_numpy())
        above = rows.column("above").to_numpy()
        restaurants.resample(above, rng)
        for name, values in (("tables", restaurants.tables),
                             ("above", restaurants.probability(above))):
            rows = rows.set_column(rows.column_names.index(name), name, pa.array(values))
        yield from rows.combine_chunks().to_batches()

    return seat


# ---------------------------------------------------------------- how tokens are dealt out

def _packed(values: np.ndarray) -> tuple[str, int, bytes]:
    """An array, compressed with equal places of its numbers side by side."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.str, len(values), pa.Codec("zstd").compress(places, asbytes=True)


def _unpacked(packed: tuple[str, int, bytes]) -> np.ndarray:
    kind, n, data = packed
    size = np.dtype(kind).itemsize
    if not n:
        return np.empty(0, kind)
    places = pa.Codec("zstd").decompress(data, n * size, asbytes=True)
    return np.frombuffer(places, np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def _packed_repeats(values: np.ndarray) -> tuple:
    """Values that often repeat, as single precision: the distinct ones and which is where."""
    distinct, place = np.unique(values.astype(np.float32), return_inverse=True)
    return _packed(distinct), _packed(place.astype(np.int32))


def _unpacked_repeats(packed: tuple) -> np.ndarray:
    return _unpacked(packed[0])[_unpacked(packed[1])]


def _packed_words(words: np.ndarray) -> tuple:
    """Frequent words take two bytes each; the numbers of the others follow."""
    rare = words >= _FREQUENT
    return _packed(np.where(rare, _FREQUENT, words).astype(np.uint16)), _packed(words[rare])


def _unpacked_words(packed: tuple) -> np.ndarray:
    words = _unpacked(packed[0]).astype(np.int64)
    words[words == _FREQUENT] = _unpacked(packed[1])
    return words


def _mixed(*keys: np.ndarray) -> np.ndarray:
    """A well spread number for each combination of keys."""
    mixed = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        mixed = (mixed ^ key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class Layout:
    """Which task has which tokens.

    Tokens are dealt out by the word before them, so all longer contexts that end in it lie in
    the same task.  ``shared`` contexts are too frequent for that: their tokens are dealt out by
    one more word, and their restaurants are split by word over all tasks.  The first of them is
    the empty context.  Neither this nor the list of ``frequent`` words, which are only stored in
    less space, changes what is counted.
    """

    def __init__(self, order: int, tasks: int, frequent: list[bytes] = (),
                 shared: list[tuple[int, ...]] = ()):
        self.order, self.tasks, self.frequent = order, tasks, list(frequent)
        # Words of shared contexts are far fewer than tokens.
        self.owners = 1 + tasks // 8
        self.shared = [(), *sorted(shared, key=lambda c: (len(c), c))]
        self.depth = np.array([len(c) for c in self.shared])
        place = {c: i for i, c in enumerate(self.shared)}
        self.parent = np.array([place[c[:-1]] if c else 0 for c in self.shared])

    def shared_context(self, words: list[np.ndarray]) -> np.ndarray:
        """For each token the longest shared context that it follows."""
        found = np.zeros(len(words[0]), np.int64)
        for i, context in enumerate(self.shared[1:], 1):
            at = np.flatnonzero(words[1] == context[0])
            for before, word in zip(words[2:], context[1:]):
                at = at[before[at] == word]
            found[at] = i
        return found

    def task_of(self, words: list[np.ndarray], shared: np.ndarray, text: np.ndarray) -> np.ndarray:
        # Tokens whose contexts are all shared need no restaurant of their task.
        depth = self.depth[shared]
        keys = [np.where(depth >= n - 1, w, 0) for n, w in enumerate(words[1:], 1)]
        keys.append(np.where(depth >= self.order - 1, text + 1, 0))
        return (_mixed(*keys) % np.uint64(self.tasks)).astype(np.int64)


def survey(docs: DataFrame, order: int, task_tokens: int) -> Layout:
    """Plan the layout from the amount of text and the words of a few thousand texts."""
    texts, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")),
                                                         F.lit(0))).first()
    few = docs.select(F.substring("text", 1, 10_000)).sample(
        min(1.0, _SURVEYED / max(texts, 1)), seed=1).limit(2 * _SURVEYED).collect()
    split = [[*(text or "").encode().lower().split(), _END] for text, in few]
    seen = Counter(w for text in split for w in text if len(w) <= 64)
    frequent = [w for w, _ in seen.most_common(_FREQUENT - 1)]
    numbers = WordNumbers(frequent)
    n_seen = sum(map(len, split))
    share = n_seen / max(1, sum(len(w) + 1 for text in split for w in text))
    tokens = size * share + texts
    contexts = Counter()
    for text in split:
        row = [0] * (order - 1) + [numbers[w] for w in text]
        for i in range(order - 1, len(row)):
            contexts.update(tuple(row[i - 1:i - 1 - n:-1] if i > n else row[i - 1::-1])
                            for n in range(1, order))
    shared = [c for c, n in contexts.items() if n > 20 and n * tokens > task_tokens / 2 * n_seen]
    return Layout(order, 1 + int(tokens // task_tokens), frequent, shared)


def _deal(layout: Layout, task_tokens: int
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, tuple]]]:
    """Number the words of texts and send each token to its task, with the words before it."""
    def blocks(first: int, about: list[tuple], texts: list[np.ndarray]) -> Iterator[tuple]:
        lengths = np.array([len(t) for t in texts])
        yield first % layout.tasks, ("texts", first, about, _packed(lengths))
        tokens = np.concatenate(texts)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # Zero stands for the places before a text's first word.
        words = [np.where(place >= n, np.roll(tokens, n), 0) for n in range(layout.order)]
        held_out = np.array([h for _, h in about], np.int32)
        text = np.repeat(2 * np.arange(len(texts), dtype=np.int32) + held_out, lengths)
        task = layout.task_of(words, layout.shared_context(words), text)
        order = np.argsort(task << 44 | words[min(1, layout.order - 1)] & (1 << 44) - 1)
        ends = np.cumsum(np.bincount(task, minlength=layout.tasks))
        for t, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if end > start:
                at = order[start:end]
                yield t, ("tokens", first, _packed(text[at]), [_packed_words(w[at]) for w in words])

    def deal(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        numbers = WordNumbers(layout.frequent)
        first, about, texts, size = 0, [], [], 0
        for row, doc_id, held_out, text in rows:
            if not texts:
                first = row
            about.append((doc_id, held_out))
            texts.append(numbers.of(text))
            size += len(texts[-1])
            if size >= task_tokens:
                yield from blocks(first, about, texts)
                about, texts, size = [], [], 0
        if texts:
            yield from blocks(first, about, texts)

    return deal


# ---------------------------------------------------------------- restaurants of one task

def _start(customers: np.ndarray) -> np.ndarray:
    """Before the first sampling, all customers of a pair sit at one table."""
    return np.minimum(customers, 1)


def _few(customers: np.ndarray) -> np.ndarray:
    return np.array([(customers == 1).sum(), (customers == 2).sum()])


def _total(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(index, values, n).astype(np.int64)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and for each place its key's number."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    number = np.empty(len(keys), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], order[new], number


class TaskTokens:
    """The tokens of one task, and its restaurants from the shared contexts downwards."""

    def __init__(self, layout: Layout, task: int, blocks: list[tuple]):
        self.layout, self.task = layout, task
        blocks = sorted((b for b in blocks if b[0] == "tokens"), key=lambda b: b[1])
        self.first = [b[1] for b in blocks]
        texts = [_unpacked(b[2]) for b in blocks]
        self.sizes = [len(t) for t in texts]
        text = np.concatenate([np.empty(0, np.int32), *texts])
        self.text = text >> 1
        words = [np.concatenate([np.empty(0, np.int64), *(_unpacked_words(b[3][n]) for b in blocks)])
                 for n in range(layout.order)]
        shared = layout.shared_context(words)
        depth = layout.depth[shared]
        # Numbers that are small within the task, so that several of them fit into one.
        rare = np.unique(np.concatenate([w[w >= _FREQUENT] for w in words]))
        small = []
        for w in words:
            small.append(w.copy())
            at = np.flatnonzero(w >= _FREQUENT)
            small[-1][at] = _FREQUENT + np.searchsorted(rare, w[at])
        bits = (_FREQUENT + len(rare)).bit_length()
        context, contexts, size = np.zeros(len(text), np.int64), [], 0
        for n in range(1, layout.order):
            if size + 2 * bits > 62:
                context = _grouped(context)[2].astype(np.int64)
                size = len(context).bit_length()
            context = context << bits | small[n]
            size += bits
            # Shared contexts have negative numbers; their restaurants are not in this task.
            contexts.append(np.where(depth >= n, -1 - shared, context) if depth.any() else context)
        # Pairs of the longest context come first; each level's pairs point to their parents.
        self.levels, self.parents = [], []
        word, chosen = small[0], np.arange(len(text))
        for context in [*contexts[::-1], -1 - shared]:
            key, at, parent = _grouped(context[chosen] << bits | word[chosen])
            chosen = chosen[at]
            self.parents.append(parent)
            self.levels.append((key >> bits, key & (1 << bits) - 1))
        self.shared, self.words = shared[chosen], words[0][chosen]
        self.owner = (_mixed(self.words) % np.uint64(layout.owners)).astype(np.int64)
        self.learned = (text & 1 == 0).astype(np.int64)
        # Customers and tables of each level, the longest context first.
        self.customers, self.tables = [], []
        below = self.learned
        for parent, (context, _) in zip(self.parents, self.levels):
            self.customers.append(_total(parent, below, len(context)))
            below = np.where(context < 0, self.customers[-1], _start(self.customers[-1]))
            self.tables.append(below)

    def few(self) -> np.ndarray:
        """How many pairs of each length of context have one and two customers."""
        return np.array([[0, 0], *(_few(c[context >= 0]) for c, (context, _) in
                                   list(zip(self.customers, self.levels))[-2::-1])])

    def requests(self) -> Iterator[tuple[int, tuple]]:
        """Pairs of shared contexts, sent to the tasks that have their words."""
        count = self.learned
        for parent, (context, _) in zip(self.parents, self.levels):
            count = _total(parent, count, len(context))
        few = self.few()
        for owner in np.unique(self.owner):
            at = self.owner == owner
            yield int(owner), (self.task, few, _packed(self.shared[at].astype(np.int32)),
                               _packed_words(self.words[at]), _packed(count[at]),
                               _packed(self.customers[-1][at]))
            few = np.zeros_like(few)

    def changes(self) -> Iterator[tuple[int, tuple]]:
        for owner in np.unique(self.owner):
            yield int(owner), (self.task, _packed(self.customers[-1][self.owner == owner]))

    def answered(self, answers: list[tuple], samples: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number in the corpus of each pair of ``requests``, and its probability by sampling."""
        in_corpus = np.empty(len(self.words), np.int64)
        probability = [np.empty(len(self.words)) for _ in range(samples)]
        for owner, count, *sampled in answers:
            at = self.owner == owner
            in_corpus[at] = _unpacked(count)
            for to, column in zip(probability, sampled):
                to[at] = _unpacked_repeats(column)
        return in_corpus, probability

    def resample(self, above: np.ndarray, discounts: list[float], sample: int) -> np.ndarray:
        """Seat all customers anew, shorter contexts first.  Returns each token's probability."""
        for i in range(len(self.levels) - 2, -1, -1):
            above = above[self.parents[i + 1]]
            context, word = self.levels[i]
            own = slice(np.searchsorted(context, 0), None)
            rows = pa.RecordBatch.from_pydict({
                "context": context[own], "word_0": word[own], "customers": self.customers[i][own],
                "tables": self.tables[i][own], "above": above[own]})
            seed = sample * self.layout.tasks + self.task
            for seated in _seat_contexts(["context"], discounts[len(self.levels) - 1 - i],
                                         seed)(iter([rows])):
                self.tables[i][own] = seated.column("tables").to_numpy()
                above[own] = seated.column("above").to_numpy()
        # Tables opened or closed below change who sits above; the others stay seated.
        for i in range(1, len(self.levels)):
            context = self.levels[i][0]
            c = self.customers[i] = _total(self.parents[i], self.tables[i - 1], len(context))
            self.tables[i] = np.where(context < 0, c,
                                      np.minimum(c, np.maximum(self.tables[i], _start(c))))
        return above[self.parents[0]]


class SharedRestaurants:
    """The restaurants of shared contexts, as far as their words belong to one task.

    ``sampling`` hands out this task's part of a total and is sent the total over all tasks.
    """

    def __init__(self, layout: Layout, task: int, requests: list[tuple], changes: list[list[tuple]]):
        self.layout, self.task = layout, task
        requests = sorted(requests, key=lambda b: b[0])
        self.sources = [(b[0], b[2][1]) for b in requests]
        self.samplings = []
        self.few = sum((b[1] for b in requests), np.zeros((layout.order, 2), np.int64))

        def column(blocks: list, place: int, unpack: Callable = _unpacked) -> np.ndarray:
            return np.concatenate([np.empty(0, np.int64), *(unpack(b[place]) for b in blocks)])

        shared = column(requests, 2).astype(np.int64)
        words, word = np.unique(column(requests, 3, _unpacked_words), return_inverse=True)
        self.in_corpus = _total(word, column(requests, 4), len(words))
        self.arrived = [column(requests, 5), *(column(sorted(c, key=lambda b: b[0]), 1)
                                               for c in changes)]
        pairs = shared << 32 | word
        found = above = np.unique(pairs)
        for _ in range(layout.depth.max()):
            above = np.unique(self._parents(above))
            found = np.union1d(found, above)
        self.context, self.word = found >> 32, found & (1 << 32) - 1
        self.parent = np.searchsorted(found, self._parents(found))
        self.entry, self.entry_word = np.searchsorted(found, pairs), word
        # Contexts are numbered by length, so the pairs of each length lie together.
        ends = np.searchsorted(layout.depth[self.context], np.arange(layout.depth.max() + 2))
        self.lengths = [slice(a, b) for a, b in zip(ends, ends[1:])]

    def _parents(self, pairs: np.ndarray) -> np.ndarray:
        return self.layout.parent[pairs >> 32] << 32 | pairs & (1 << 32) - 1

    def _seat_arrived(self, sample: int, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        customers = _total(self.entry, self.arrived[sample], len(self.context))
        for at in self.lengths[::-1]:
            c = customers[at]
            tables[at] = np.minimum(c, np.maximum(tables[at], _start(c)))
            if at is not self.lengths[0]:
                customers += _total(self.parent[at], tables[at], len(customers))
        return customers, tables

    def sampling(self) -> Generator[np.ndarray, np.ndarray, None]:
        n = len(self.layout.shared)
        customers, tables = self._seat_arrived(0, np.zeros(len(self.context), np.int64))
        few = self.few.copy()
        for length, at in enumerate(self.lengths):
            few[length] += _few(customers[at])
        corpus = yield np.array([[self.in_corpus.sum(), (self.in_corpus > 0).sum()], *few])
        discounts, frequency = _discounts(corpus), _frequency(self.in_corpus, corpus)
        for sample in range(len(self.arrived)):
            if sample:
                customers, tables = self._seat_arrived(sample, tables)
            seated, open_tables = yield np.array([_total(self.context, customers, n),
                                                  _total(self.context, tables, n)])
            discount = np.array(discounts)[self.layout.depth]
            opening = discount * np.random.default_rng(sample).gamma(
                (_CONCENTRATION + discount * open_tables) / discount)
            self.samplings.append(frequency[self.word])
            probability = self.samplings[-1]
            for length, at in enumerate(self.lengths):
                context, d = self.context[at], discounts[length]
                above = probability[self.parent[at] if length else at]
                tables[at] = draw_tables(customers[at], opening[context] * above, d,
                                         np.random.default_rng([sample, length, self.task]))
                open_tables = yield _total(context, tables[at], n)
                probability[at] = (
                    customers[at] - d * tables[at] + (_CONCENTRATION + d * open_tables[context])
                    * above) / (_CONCENTRATION + seated[context])
        yield np.zeros(0)

    def after(self, totals: list[np.ndarray]) -> np.ndarray | None:
        """Sample as far as ``totals`` are known.  Returns this task's part of the next."""
        steps = self.sampling()
        part = next(steps)
        for total in totals:
            part = steps.send(total)
        return part

    def answers(self) -> Iterator[tuple[int, tuple]]:
        start = 0
        for source, n in self.sources:
            at = slice(start, start + n)
            start += n
            yield source, (self.task, _packed(self.in_corpus[self.entry_word[at]]), *(
                _packed_repeats(p[self.entry[at]]) for p in self.samplings))


def _discounts(corpus: np.ndarray) -> list[float]:
    """A discount for each length of context, from its pairs with one and two customers."""
    return [min(0.95, max(0.1, once / max(1, once + 2 * twice))) for once, twice in corpus[1:]]


def _frequency(in_corpus: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    n_words, n_distinct = corpus[0]
    return (in_corpus + 0.5) / (n_words + 0.5 * (n_distinct + 1))


# ---------------------------------------------------------------- the whole model

def _by_task(blocks: RDD, tasks: int) -> RDD:
    """One list of blocks for each task."""
    return blocks.partitionBy(tasks, int).values().glom()


def _side_by_side(lists: list[RDD]) -> RDD:
    """The lists that each task has in all of ``lists``."""
    found = lists[-1].map(lambda blocks: [blocks])
    # The first list is the longest and takes the fewest turns this way.
    for other in lists[-2::-1]:
        found = other.zip(found).map(lambda pair: [pair[0], *pair[1]])
    return found


def _in_tasks(lists: list[RDD], work: Callable[..., Iterable]) -> RDD:
    """``work`` gets a task's number and its lists of blocks."""
    return _side_by_side(lists).mapPartitionsWithIndex(
        lambda task, found: (row for blocks in found for row in work(task, *blocks)))


def _seated(layout: Layout, corpus: np.ndarray, samples: int, task: int, blocks: list[tuple],
            answers: list[tuple]) -> tuple[TaskTokens, np.ndarray, np.ndarray]:
    """A task's tokens after ``samples`` samplings, with the mean probability of each token
    and its word's number in the corpus."""
    tokens = TaskTokens(layout, task, blocks)
    in_corpus, shared = tokens.answered(answers, samples)
    total = np.zeros(len(tokens.text))
    for sample, above in enumerate(shared):
        total += tokens.resample(above, _discounts(corpus), sample)
    for parent in tokens.parents[::-1]:
        in_corpus = in_corpus[parent]
    return tokens, total / samples, in_corpus


def _text_sums(layout: Layout, corpus: np.ndarray, samples: int, task: int, blocks: list[tuple],
               answers: list[tuple]) -> Iterator[tuple[int, tuple]]:
    """What a task's tokens add to the scores of their texts."""
    yield from ((task, b) for b in blocks if b[0] == "texts")
    tokens, probability, in_corpus = _seated(layout, corpus, samples, task, blocks, answers)
    values = [in_corpus > 0, np.log10(_frequency(in_corpus, corpus)), np.log10(probability)]
    start = 0
    for first, size in zip(tokens.first, tokens.sizes):
        at = slice(start, start + size)
        start += size
        texts, text = np.unique(tokens.text[at], return_inverse=True)
        known, base, score = (np.bincount(text, v[at]) for v in values)
        yield first % layout.tasks, ("sums", first, _packed(np.diff(texts, prepend=0)),
                                     _packed(known.astype(np.int32)),
                                     _packed(np.rint(base * _BASE_STEPS).astype(np.int64)),
                                     _packed(score.astype(np.float32)))


def _text_rows(n_words: int, blocks: list[tuple]) -> Iterator[tuple]:
    found = {first: (about, _unpacked(lengths), np.zeros((3, len(about))))
             for kind, first, about, lengths in (b for b in blocks if b[0] == "texts")}
    for _, first, texts, *values in sorted((b for b in blocks if b[0] == "sums"),
                                           key=lambda b: b[1]):
        found[first][2][:, np.cumsum(_unpacked(texts))] += [_unpacked(v) for v in values]
    for about, lengths, sums in found.values():
        for (doc_id, held_out), n, known, base, score in zip(about, lengths.tolist(), *sums.tolist()):
            yield doc_id, held_out, n, int(known), n_words, base / _BASE_STEPS, score


def score_texts(docs: DataFrame, order: int = 3, samples: int = 2,
                task_tokens: int = _TASK_TOKENS) -> DataFrame:
    """Log10 probability of each whole text under a model of the training texts.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; further columns are ignored.
    Texts marked ``held_out`` are scored but not learned from (a null mark counts as
    false).  Words are separated by white space and lower-cased (A to Z only); the end
    of a text counts as one more token, which is all that a null or empty text has.
    Repeated rows count and are scored as often as they occur; an empty table gives no rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (by smoothed word frequencies
    alone) and ``score``.  Word frequencies and contexts of up to ``order - 1`` words come
    from all training texts.  ``samples`` seatings are averaged; every customer is seated
    anew for each.  A task holds about ``task_tokens`` tokens at once.

    Tokens are shuffled once.  Later steps read them from there and repeat the earlier
    samplings, which give the same seatings again, instead of storing them.
    """
    layout = survey(docs, order, task_tokens)
    texts = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"),
                        F.coalesce("held_out", F.lit(False)), "text")
    tokens = _by_task(texts.rdd.mapPartitions(_deal(layout, task_tokens)), layout.tasks)

    def requests(task: int, blocks: list[tuple]) -> Iterator[tuple[int, tuple]]:
        return TaskTokens(layout, task, blocks).requests()

    def restaurants(task: int, blocks: list[list[tuple]]) -> SharedRestaurants:
        return SharedRestaurants(layout, task, blocks[0], blocks[1:])

    def next_total() -> np.ndarray:
        known = list(totals)
        return _in_tasks(arrived, lambda task, *blocks: [
            restaurants(task, blocks).after(known)]).reduce(np.add)

    def answer(known: list[np.ndarray]) -> Callable[..., Iterator[tuple[int, tuple]]]:
        def found(task: int, *blocks: list[tuple]) -> Iterator[tuple[int, tuple]]:
            shared = restaurants(task, blocks)
            shared.after(known)
            return shared.answers()
        return found

    def changes(samples: int, task: int, blocks: list[tuple], answers: list[tuple]
                ) -> Iterator[tuple[int, tuple]]:
        return _seated(layout, corpus, samples, task, blocks, answers)[0].changes()

    arrived, totals = [_by_task(_in_tasks([tokens], requests), layout.owners)], []
    totals.append(next_total())
    corpus = totals[0]
    for sample in range(samples):
        if sample:
            arrived.append(_by_task(_in_tasks([tokens, answers], partial(changes, sample)),
                                    layout.owners))
        for _ in range(2 + layout.depth.max()):
            totals.append(next_total())
        answers = _by_task(_in_tasks(arrived, answer(list(totals))), layout.tasks)
    sums = _by_task(_in_tasks([tokens, answers], partial(_text_sums, layout, corpus, samples)),
                    layout.tasks)
    n_words = int(corpus[0][0])
    return docs.sparkSession.createDataFrame(
        sums.flatMap(partial(_text_rows, n_words)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double", verifySchema=False)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    return score_texts(documents(spark, folder).withColumn("held_out", in_fold("doc_id", 5, 1)))
