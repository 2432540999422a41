"""Removal of lines that repeat, up to a few typing differences, across a corpus.

Two lines within ``edits`` edits share at least one of ``edits`` + 1 segments,
shifted by no more than the edits before or after it.  Every line indexes its
own segments and probes those of lines up to ``edits`` characters shorter, so
only lines that meet in a segment are compared, by banded edit distance.

Where many different lines share a segment, as in variants of one paragraph or
in logs, they are not compared with each other.  Each is compared with one of
them, the pivot, and meets only lines that leave the pivot at the same letter or
that become equal by edits towards it.  Lines that still crowd together then
meet by their rarest pieces of a few letters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamwatch.llm.columns import Workspace
from jamwatch.operators.joins import sized_broadcast

#: Shorter lines stay: headings, list items and brackets repeat for good reason.
LEAST_CHARS = 20
EDITS = 2
#: Lines that share a segment and are compared with each other; more of them are first split by pivots.
MOST_TOGETHER = 50
#: How often crowded lines are split by new pivots before they meet by rare pieces.
SPLITS = 2
#: Letters of the pieces in which such lines are compared.
PIECE = 3
#: A line with more copies than this is told apart from its first occurrence before segments are shuffled.
MANY_COPIES = 20


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """Array of (key, indexed): the line's own segments, and the substrings where a similar line's would be.

    Keys hold the length and number of the segment they look for.  Lines are
    longer than 2 * ``edits``.
    """
    length = F.char_length(line)
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        size = F.floor(other / (edits + 1)).cast("int")
        for number in range(edits + 1):
            last = number == edits
            own_size = other - size * edits if last else size
            begin = size * number + 1
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                key = F.xxhash64(other, F.lit(number), F.substring(line, begin + shift, own_size))
                keys.append(F.struct(key.alias("key"), F.lit(shorter == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def letter_parity(line: Column) -> Column:
    """Bits that tell which characters occur an odd number of times; an edit changes two at most."""
    return F.aggregate(
        F.split(line, ""), F.lit(0).cast("long"),
        lambda bits, char: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 64)),
    )


def common_start(one: Column, other: Column) -> Column:
    """How many first characters two texts share, by ever smaller steps; for texts over 2**25 it may be fewer."""
    steps = F.array(*(F.lit(1 << i) for i in range(24, -1, -1)))
    shorter = F.least(F.char_length(one), F.char_length(other))

    def further(done: Column, step: Column) -> Column:
        same = (done + step <= shorter) & (one.substr(done + 1, step) == other.substr(done + 1, step))
        return F.when(same, done + step).otherwise(done)

    return F.aggregate(steps, F.lit(0), further)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def within_edits(one: Column, other: Column, edits: int) -> Column:
    """Whether two texts are within ``edits`` edits.

    Only what lies between their common start and end is compared by banded edit
    distance, as Spark's takes time with the square of the length.
    """

    def rest(pair: Column) -> Column:
        """What follows the common start, turned round."""
        return bound(common_start(pair["one"], pair["other"]), lambda same: F.struct(*(
            F.reverse(pair[name].substr(same + 1, F.lit(1 << 30))).alias(name) for name in ("one", "other"))))

    pair = F.struct(one.alias("one"), other.alias("other"))
    return bound(pair, lambda whole: bound(rest(whole), lambda turned: bound(
        rest(turned), lambda middle: F.levenshtein(middle["one"], middle["other"], edits) >= 0)))


def rare_piece_keys(texts: DataFrame, work: Workspace, edits: int = EDITS, size: int = PIECE) -> DataFrame:
    """``line_id``, ``key`` and ``indexed``: keys of which any two lines within ``edits`` edits have one in common.

    An edit changes at most ``size`` of a line's pieces of ``size`` letters,
    counting repeated ones each.  So with all pieces in one order, similar lines
    share one of their first ``edits`` * ``size`` + 1.  Rare pieces come first, as
    few other lines have them.
    """
    letters = F.transform(F.array(F.split("line", "")), lambda own: F.arrays_zip(
        *(F.slice(own, i + 1, F.size(own)).alias(f"letter{i}") for i in range(size))))
    counted = work.store(
        texts.select("line_id", F.char_length("line").alias("length"), F.explode(F.get(letters, 0)).alias("piece"))
        .where(f"piece.letter{size - 1} is not null")
        .groupBy("line_id", "length", F.xxhash64("piece").alias("piece")).agg(F.count("*").alias("n"))
        .select("line_id", "length", F.explode(
            F.transform(F.sequence(F.lit(1), "n"), lambda copy: F.xxhash64("piece", copy))).alias("piece")),
        "line-pieces",
    )
    common = counted.groupBy("piece").agg(F.count("*").alias("lines"))
    order = Window.partitionBy("line_id").orderBy("lines", "piece")
    first = counted.join(sized_broadcast(common), "piece").withColumn("at", F.row_number().over(order)).where(
        F.col("at") <= edits * size + 1)
    keys = F.array(*(
        F.struct(F.xxhash64("piece", F.col("length") - shorter).alias("key"), F.lit(shorter == 0).alias("indexed"))
        for shorter in range(edits + 1)))
    return work.store(first.select("line_id", F.inline(keys)), "line-piece-keys")


def towards(line: Column, pivot: Column, at: Column) -> Column:
    """The three texts one edit from ``line`` that go on as ``pivot`` does after ``at`` letters or skip a letter there."""
    end = F.lit(1 << 30)
    start, letter = line.substr(F.lit(1), at), pivot.substr(at + 1, F.lit(1))
    rest, after = line.substr(at + 1, end), line.substr(at + 2, end)
    return F.array_distinct(F.array(F.concat(start, letter, after), F.concat(start, after), F.concat(start, letter, rest)))


def levels(cost: Column, edits: int) -> Column:
    """Array of (level, indexed): texts meet at a level if one has that cost and both together at most ``edits``."""
    return F.transform(F.sequence(F.lit(0), F.least(cost, edits - cost)), lambda level: F.struct(
        level.alias("level"), (level == cost).alias("indexed")))


def central_texts(states: DataFrame, work: Workspace, number: int) -> DataFrame:
    """``group`` and ``pivot``, the text that shares the longest starts with the others of its group."""
    step = F.call_function("shiftleft", F.lit(1), F.greatest(F.lit(0), F.floor(F.log2(F.char_length("text"))).cast("int") - 4))
    starts = F.transform(F.sequence(F.lit(1), F.floor(F.char_length("text") / step).cast("int")), lambda i: F.xxhash64(
        "group", i * step, F.col("text").substr(F.lit(1), i * step)))
    marks = states.select("group", F.xxhash64("text").alias("text_id"), F.explode(starts).alias("start"))
    shared = marks.join(marks.groupBy("start").agg(F.count("*").alias("texts")), "start")
    best = work.store(
        shared.groupBy("group", "text_id").agg(F.sum("texts").alias("texts")).groupBy("group").agg(
            F.max_by("text_id", F.struct("texts", "text_id")).alias("best")),
        f"pivot-ids-{number}",
    )
    return states.join(sized_broadcast(best), "group").where(F.xxhash64("text") == F.col("best")).groupBy("group").agg(
        F.first("text").alias("pivot"))


def split_by_pivots(states: DataFrame, work: Workspace, edits: int, number: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of similar lines in the groups of ``states``, and smaller groups in which all others meet.

    ``states`` has ``group``, ``line_id``, ``place``, ``parity``, and ``text``, which is ``cost``
    edits from the line.  Of two similar texts, the one that leaves the pivot
    first can make its first edit there, towards the pivot.  So edit by edit they
    become equal, or leave the pivot at the same letter and share a new group.
    """
    reached = states.join(sized_broadcast(work.store(central_texts(states, work, number), f"pivots-{number}")), "group")
    steps = []
    for _ in range(edits + 1):
        steps.append(reached.withColumn("at", F.when(F.col("cost") < edits, common_start(F.col("text"), F.col("pivot")))))
        reached = steps[-1].where((F.col("cost") < edits) & (F.col("text") != F.col("pivot"))).select(
            "group", "line_id", "place", "parity", F.explode(towards(F.col("text"), F.col("pivot"), F.col("at"))).alias("text"),
            (F.col("cost") + 1).alias("cost"), "pivot")
    reached = steps[0]
    for step in steps[1:]:
        reached = reached.union(step)
    reached = work.store(
        reached.where(F.col("cost") <= edits).select(
            F.xxhash64("group", "at").alias("group"), "line_id", "place", "parity", F.xxhash64("text").alias("text_id"),
            F.when((F.col("cost") < edits) & (F.col("text") != F.col("pivot")), F.col("text")).alias("text"), "cost"),
        f"pivot-steps-{number}",
    )

    # Lines with an equal text are similar, so the first of them is enough to tell the others' repeats.
    equal = reached.select("line_id", "place", "text_id", F.inline(levels(F.col("cost"), edits))).distinct()
    own = F.struct("place", "line_id")
    firsts = equal.groupBy("text_id", "level").agg(
        F.min(own).alias("first"), F.min(F.when(F.col("indexed"), own)).alias("first_indexed"),
        F.min("line_id").alias("low"), F.max("line_id").alias("high"),
    ).where("low < high and first_indexed is not null")
    others = F.array("first_indexed.line_id", F.when(F.col("indexed"), F.col("first.line_id")))
    pairs = equal.join(firsts, ["text_id", "level"]).select("line_id", F.explode(others).alias("other_id")).where(
        "line_id != other_id").distinct()

    # What has become the pivot needs no group: texts that it is near to become equal to it as well.
    group = Window.partitionBy("group")
    groups = (
        reached.where("text is not null").drop("text_id").distinct()
        .select("*", F.min("line_id").over(group).alias("low"), F.max("line_id").over(group).alias("high"),
                (2 * F.min("cost").over(group)).alias("least"), F.count("*").over(group).alias("lines"))
        .where(f"low < high and least < {edits}").drop("low", "high", "least")
    )
    return work.store(pairs, f"pivot-pairs-{number}"), work.store(groups, f"pivot-groups-{number}")


def near_repeats(documents: DataFrame, firsts: DataFrame, work: Workspace, edits: int, least: int) -> DataFrame:
    """``line_id`` and ``check`` of the lines that are within ``edits`` edits of an earlier one.

    ``documents`` is as :func:`document_lines` takes it; ``firsts`` has the place
    and the number of copies of each distinct line.
    """
    copied = firsts.where(F.col("copies") > MANY_COPIES).select("line_id", "check", F.col("place").alias("first"))
    fresh = document_lines(documents, least).join(sized_broadcast(copied), ["line_id", "check"], "left").where(
        "first is null or first = place")
    group = Window.partitionBy("key")
    meeting = work.store(
        fresh.select("line_id", F.inline(segment_keys(F.col("line"), edits)))
        .select(
            "*", F.min("line_id").over(group).alias("low"), F.max("line_id").over(group).alias("high"),
            F.max("indexed").over(group).alias("probed"), F.count("*").over(group).alias("lines"),
        )
        .where("low < high and probed").select("key", "line_id", "indexed", "lines", "low").distinct(),
        "line-segments",
    )
    ids = sized_broadcast(work.store(meeting.select("line_id").distinct(), "line-candidates"))
    texts = work.store(
        document_lines(documents, least).join(ids, "line_id", "left_semi")
        .groupBy("line_id", "check").agg(F.first("line").alias("line"))
        .join(firsts.select("line_id", "check", "place"), ["line_id", "check"])
        .withColumn("parity", letter_parity(F.col("line"))),
        "line-texts",
    )
    crowded = F.col("lines") > MOST_TOGETHER
    sides = meeting.where(~crowded).join(texts.select("line_id", "parity"), "line_id").select("line_id", "key", "indexed", "parity")
    states = work.store(
        meeting.where(crowded).select(F.col("low").alias("group"), "line_id").distinct()
        .join(texts.select("line_id", "place", "parity", F.col("line").alias("text"), F.lit(0).alias("cost")), "line_id")
        .select("group", "line_id", "place", "parity", "text", "cost"),
        "crowded-lines",
    )
    equal = []
    for number in range(SPLITS):
        if states.isEmpty():
            break
        found, groups = split_by_pivots(states, work, edits, number)
        equal.append(found)
        # Texts that are all edits but one away from their lines have one edit left in their group.
        sides = sides.union(groups.where(~crowded).select(
            "line_id", "group", "parity", F.inline(levels(F.col("cost"), edits - 1))).select(
            "line_id", F.xxhash64("group", "level").alias("key"), "indexed", "parity"))
        states = groups.where(crowded).drop("lines")
    if not states.isEmpty():
        many = texts.join(sized_broadcast(states.select("line_id").distinct()), "line_id", "left_semi")
        sides = sides.union(rare_piece_keys(many, work, edits).join(texts.select("line_id", "parity"), "line_id"))
    sides = work.store(sides.distinct(), "line-sides")
    probe = sides.select("key", F.col("line_id").alias("other_id"), F.col("parity").alias("other_parity"))
    close = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2 * edits
    pairs = sides.where("indexed").join(probe, "key").where((F.col("line_id") != F.col("other_id")) & close).select(
        "line_id", "other_id")
    for found in equal:
        pairs = pairs.union(found)
    pairs = pairs.select(
        F.least("line_id", "other_id").alias("line_id"), F.greatest("line_id", "other_id").alias("other_id")).distinct()
    left = texts.select("line_id", "check", "line", "place")
    right = left.toDF("other_id", "other_check", "other", "other_place")
    one, other = F.struct("line_id", "check"), F.struct(F.col("other_id").alias("line_id"), F.col("other_check").alias("check"))
    later = F.when(F.col("place") > F.col("other_place"), one).otherwise(other)
    similar = within_edits(F.col("line"), F.col("other"), edits)
    return pairs.join(left, "line_id").join(right, "other_id").where(similar).select(F.inline(F.array(later))).distinct()


def document_lines(documents: DataFrame, least: int) -> DataFrame:
    """Lines of ``least`` characters or more with their place, and 128 bits of hash in ``line_id`` and ``check``.

    ``documents`` has ``_id`` and ``_text``.
    """
    return (
        documents.select("_id", F.posexplode(F.split("_text", "\n", -1)).alias("at", "line"))
        .where(F.char_length("line") >= least)
        .select(F.xxhash64("line").alias("line_id"), F.xxhash64(F.lit(1), "line").alias("check"),
                F.struct("_id", "at").alias("place"), "line")
    )


def drop_repeated_lines(
    documents: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without the lines seen before, and ``dropped_lines``, how many went from each.

    Documents are read in the order of their ids.  A line of ``least``
    characters or more goes if an earlier line equals it or is within ``edits``
    edits.  Other lines keep their order.  Null and empty texts, and every row,
    stay; rows that repeat an id lose the same lines.  An existing column
    ``dropped_lines`` is replaced, any other column stays as it is.
    """
    work = Workspace(documents.sparkSession, "repeated-lines")
    rows = documents.drop("dropped_lines")
    own = rows.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    places = work.store(document_lines(own, least).drop("line"), "line-places")
    firsts = work.store(
        places.groupBy("line_id", "check").agg(F.min("place").alias("place"), F.count("*").alias("copies")), "line-firsts")
    near = near_repeats(own, firsts, work, edits, least)

    kept = firsts.join(near, ["line_id", "check"], "left_anti").select("place", F.lit(True).alias("kept"))
    dropped = work.finish(
        places.join(kept, "place", "left").where("kept is null")
        .groupBy(F.col("place._id").alias(id_col)).agg(F.collect_set("place.at").alias("dropped"))
    )
    # Packed into one struct, the columns cannot clash with those of the result.
    packed = rows.select(F.col(id_col), F.struct(*rows.columns).alias("row"))
    text = F.col("row").getField(text_col)

    def without(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(rest, lambda at: F.get(lines, at)), "\n")

    cleaned = F.get(F.transform(F.array(F.split(text, "\n", -1)), without), 0)
    return packed.join(sized_broadcast(dropped), id_col, "left").select(
        *(F.when(F.col("dropped").isNull(), text).otherwise(cleaned).alias(name) if name == text_col
          else F.col("row").getField(name).alias(name) for name in rows.columns),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("dropped_lines"),
    )
