import random
import re
from functools import cache
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from martflow.llm import fuzzy_lines, plans
from martflow.llm.fuzzy_lines import LineSimilarity, dedup_lines, line_fingerprints
from martflow.llm.storage import stored
from tests.builders import frame
from tests.compare import rows_of
from tests.llm import plain
from tests.llm.builders import corpus, edited, prose, quoting_lines, unruly

SPARKS_SEED = 42


@cache
def simhash(form):
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARKS_SEED) for word in set(form.split())
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def by_brute_force(texts, similarity):
    def linked(one, other):
        allowed = max(len(one), len(other)) * (100 - similarity.percent) // 100
        return plain.edit_distance(one, other) <= allowed

    lines = {key: (text or "").split("\n") for key, text in sorted(texts.items())}
    forms, firsts = {}, {}
    for key, own in lines.items():
        for number, line in enumerate(own):
            if form := " ".join(re.findall(r"[^\W_]+", line.lower())):
                forms[key, number] = firsts.setdefault(form, (key, number))
    links = [(firsts[a], firsts[b]) for a, b in combinations(firsts, 2) if linked(a, b)]
    gone = forms.keys() - set(plain.roots(firsts.values(), links).values())
    return len(links), [
        (
            key,
            texts[key]
            and "\n".join(line for n, line in enumerate(own) if (key, n) not in gone),
            [n for n in range(len(own)) if (key, n) in gone],
        )
        for key, own in lines.items()
    ]


def test_fingerprints_are_simhashes_computed_in_the_jvm(capsys):
    forms = [prose(n, words) for n, words in enumerate([1, 2, 3, 40, 5000, 200_000])]
    found = line_fingerprints(corpus({1: "\n".join(forms).upper()}))
    found.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    unsigned = [value % 2**64 for _, value in rows_of(found, "line_no", "simhash")]
    assert unsigned == list(map(simhash, forms))


def test_the_first_occurrence_stays_in_an_unruly_table():
    long = prose(1, 3000)
    reordered = " ".join(reversed(prose(2, 30).split()))
    texts = {
        5: f"All rights  reserved!\n\n---\n{edited(long, 7, 2000)}\n{reordered}\n",
        2: f"all rights reserved\n\n---\n{long}\n{prose(2, 30)}\nALL RIGHTS, RESERVED\r",
        7: "all rights reserved",
        8: None,
        9: "",
    }
    found = dedup_lines(
        unruly(texts, "line", "line_no", "n_lines", "removed_lines", "simhash")
    )
    assert rows_of(found, "doc_id", "text", "n_lines", "removed_lines", "line") == [
        (2, f"all rights reserved\n\n---\n{long}\n{prose(2, 30)}", 6, [5], "extra"),
        (5, f"\n---\n{reordered}\n", 6, [0, 3], "extra"),
        (7, "", 1, [0], "extra"),
        (8, None, 0, [], "extra"),
        (9, "", 0, [], "extra"),
    ]


@pytest.mark.parametrize(
    "lines, blocks", [(0, 5), (10**7, 5), (10**9, 6), (4 * 10**11, 8)]
)
def test_keys_grow_with_the_stated_corpus_and_miss_no_sure_pair(
    monkeypatch, lines, blocks
):
    monkeypatch.setenv(plans.LINES_VARIABLE, str(lines))
    similarity = plans.line_similarity()
    assert similarity.blocks == blocks
    masks = similarity.masks()
    for flipped in combinations([1 << bit for bit in range(64)], similarity.sure_bits):
        assert not all(map(sum(flipped).__and__, masks))


def test_too_few_blocks_for_the_sure_bits_are_refused():
    with pytest.raises(ValueError, match="below blocks"):
        LineSimilarity(blocks=3)


@pytest.mark.parametrize("blocks, some_links", [(5, 25), (8, 15)])
def test_large_groups_match_the_comparison_of_all_pairs(blocks, some_links):
    draw = random.Random(5)
    similarity = LineSimilarity(percent=96, blocks=blocks, bucket_rows=7)
    bases = [prose(n, 30) for n in range(3)]
    variants = [
        edited(draw.choice(bases), draw.randrange(30), by=prose(n, 1))
        for n in range(75)
    ]
    texts = {n: "\n".join([*variants[n::25], prose(f"own {n}", 9)]) for n in range(25)}
    links, expected = by_brute_force(texts, similarity)
    assert links > some_links
    found = dedup_lines(corpus(texts), similarity)
    assert rows_of(found, "doc_id", "text", "removed_lines") == expected


def test_one_changed_word_is_found_in_lines_of_every_length():
    sizes = [*range(4, 40), 60, 90]
    lines = [prose(f"line {words}", words) for words in sizes]
    copies = [edited(line, 7 * n % sizes[n], by="new") for n, line in enumerate(lines)]
    similar = [
        n
        for n, pair in enumerate(zip(lines, copies))
        if 5 * plain.edit_distance(*pair) <= max(map(len, pair))
    ]
    assert len(similar) > 30
    found = dedup_lines(corpus({1: "\n".join(lines), 2: "\n".join(copies)}))
    assert rows_of(found, "doc_id", "removed_lines") == [(1, []), (2, similar)]


@pytest.mark.parametrize("percent, blocks", [(80, 5), (80, 8), (70, 5)])
def test_edits_up_to_the_limit_are_found_without_a_word_in_common(percent, blocks):
    draw = random.Random(7)
    similarity = LineSimilarity(percent=percent, blocks=blocks)
    texts = {}
    for length in [*range(4, 42), 79, 80]:
        # Made-up letters, damaged for the test: anywhere if they are few, else in the middle.
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
        edits = length * (100 - percent) // 100
        start = (length - edits) // 2
        places = (
            draw.sample(range(length), edits)
            if length < 20
            else range(start, start + edits)
        )
        copy = "".join(
            "0" * (length % 2) if at in places else c for at, c in enumerate(line)
        )
        texts[length] = f"{line}\n{copy}\n{'1' * (edits + 1)}{line[edits + 1 :]}"
    links, expected = by_brute_force(texts, similarity)
    assert links >= 39
    found = dedup_lines(corpus(texts), similarity)
    assert rows_of(found, "doc_id", "text", "removed_lines") == expected


def test_changes_spread_over_a_line_are_found():
    lines = [prose(f"spread {words}", words) for words in range(41, 200, 10)]
    copies = [edited(line, *range(0, 200, 10)) for line in lines]
    found = dedup_lines(corpus({1: "\n".join(lines), 2: "\n".join(copies)}))
    assert rows_of(found, "doc_id", "text") == [(1, "\n".join(lines)), (2, "")]


def test_lines_that_quote_one_passage_are_compared_without_listing_their_pairs(
    stored_pairs,
):
    texts = quoting_lines(120)
    found = dedup_lines(corpus(texts), LineSimilarity(bucket_rows=50))
    expected = [(key, [0] if key >= 1000 else []) for key in sorted(texts)]
    assert rows_of(found, "doc_id", "removed_lines") == expected
    assert 0 < max(stored_pairs) < 10 * len(texts)


def test_working_in_parts_loses_no_link(monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_LEAST_ROOM", 14_000)
    texts = quoting_lines(12) | {n: prose(f"alone {n}", 28) for n in range(100, 250)}
    texts |= {1000 + n: edited(texts[n], 5) for n in range(100, 108)}
    texts |= {50: "all rights reserved", 1050: "al right reserve"}
    expected = [(key, [0] if key >= 1000 else []) for key in sorted(texts)]
    assert rows_of(dedup_lines(corpus(texts)), "doc_id", "removed_lines") == expected


def test_each_remainder_of_a_short_line_is_made_once():
    lines = ["a", "aaaaa", "abababab ab", "mississippi été été"]
    table = frame("text string, length int", *((line, len(line)) for line in lines))
    expected = {
        (len(line), "".join(left))
        for line in lines
        for deleted in range(len(line) // 5 + 1)
        for left in combinations(line, len(line) - deleted)
    }
    found = fuzzy_lines._remainders(table, LineSimilarity())
    assert sorted(rows_of(found, "length", "text")) == sorted(expected)


def test_no_pair_at_the_very_limit_is_ruled_out_early():
    draw, pairs = random.Random(11), []
    for _ in range(300):
        # Made-up letters, damaged for the test by one kind of edit in each half.
        letters = draw.choice(["ab ", "abcdefghijklmnopqrstuvwxyz", "aéжз語学𠀀𠀁 "])
        line = "".join(draw.choices(letters, k=draw.randint(110, 160)))
        kinds, every = draw.choices(["", "0", "0{}"], k=2), draw.randint(2, 5)
        copy = "".join(
            c if at % every else kinds[2 * at // len(line)].format(c)
            for at, c in enumerate(line)
        )
        pairs.append(
            (line, copy, len(line), len(copy), plain.edit_distance(line, copy))
        )
    table = frame(
        "text string, other_text string, chars int, other_chars int, edits int", *pairs
    )
    both = [fuzzy_lines._byte_per_char(F.col(name)) for name in ("text", "other_text")]
    edits = F.col("edits")
    possible = fuzzy_lines._may_be_within(*both, edits) & fuzzy_lines._ends_within(
        edits
    )
    assert table.where(possible).count() == len(pairs)


def test_long_lines_that_share_only_a_passage_need_no_edit_distance(monkeypatch):
    def refused(one, other, edits):
        return F.assert_true(one == other).isNotNull()

    monkeypatch.setattr(fuzzy_lines, "_within", refused)
    texts = {
        n: "the " * 100 + f"{word} " * 2000
        for n, word in enumerate(["baco", "difu", "gajé"])
    }
    assert rows_of(dedup_lines(corpus(texts)), "doc_id", "text") == list(texts.items())


def crowded_bucket(texts, core_size):
    """Every text as a member of one bucket, in which the first ones are connected already."""
    outsiders = len(texts) - core_size
    core = "named_struct('doc_id', 0L, 'line_no', 0)"
    lines = corpus(texts).selectExpr(
        "*", "named_struct('doc_id', doc_id, 'line_no', 0) AS line"
    )
    return lines.selectExpr(
        *("line", "7L AS bucket", "bigint(NULL) AS simhash", "length(text) AS length"),
        *(f"{len(texts)}L AS size", f"{outsiders}L AS outsiders", f"{core} AS core"),
        f"IF(doc_id < {core_size}, {core}, line) AS label",
    )


def test_a_line_visits_only_the_tiles_that_hold_lengths_in_its_reach():
    texts = {n: "a" * int(30 * 1.02 ** (n // 2)) for n in range(1, 401)}
    seats = F.array(F.struct("bucket", "core", "salt", "first", "last")).alias("seats")
    lines = fuzzy_lines._seated(
        crowded_bucket(texts, 0), LineSimilarity(bucket_rows=10)
    )
    lines = stored(lines.select("line", "label", seats, F.expr("map(7L, 1) AS starts")))
    visits, met = 0, []
    for part in range(3):
        visitors, hosts = fuzzy_lines._visitors_and_hosts(lines, part, 3)
        visits += visitors.count()
        pairs = visitors.join(hosts, ["bucket", "salt"]).select(
            "line.doc_id", "other.doc_id"
        )
        met += map(tuple, pairs.collect())
    in_reach = {
        (a, b)
        for a, b in combinations(texts, 2)
        if 5 * len(texts[a]) >= 4 * len(texts[b])
    }
    assert in_reach | {(b, a) for a, b in in_reach} <= set(met)
    assert len(met) == len(set(met))
    assert visits < 8 * len(texts)


def test_one_link_joins_a_line_to_a_large_group():
    texts = {n: f"{prose('notice', 30)} {n}" for n in range(60)}
    members = crowded_bucket(texts, 59)
    links = fuzzy_lines._verified_in_place(
        members, corpus(texts), LineSimilarity(), 2**25, stored
    )
    assert rows_of(links, "line.doc_id") == [(59,)]


def test_cutting_off_common_ends_changes_no_verdict():
    draw, pairs = random.Random(13), []
    for _ in range(300):
        # Made-up letters. Those of the last choice all end in the same byte.
        letters = draw.choice(["ab ", "abcdefghijklmnopqrstuvwxyz", "aéж語𠀀 ", "éũЩ"])
        sizes = draw.choices([0, 1, 2, 31, 32, 33, 70], k=4)
        head, one, other, tail = (
            "".join(draw.choices(letters, k=size)) for size in sizes
        )
        both = f"{head}a{one}{tail}", f"{head}{other}b{tail}"
        edits = plain.edit_distance(*both)
        pairs += [
            (*both, *map(len, both), n, n >= edits) for n in (edits, max(0, edits - 1))
        ]
    columns = "text string, other_text string, chars int, other_chars int, edits int, right boolean"
    table = fuzzy_lines._with_bytes(
        fuzzy_lines._with_bytes(frame(columns, *pairs)), "other_"
    )
    allowed = F.col("edits")
    linked = fuzzy_lines._linked(
        allowed, lambda a, b: fuzzy_lines._within(a, b, allowed)
    )
    assert (
        table.where(F.coalesce(linked, F.lit(False)) != F.col("right")).collect() == []
    )


def test_near_copies_need_no_edit_distance_of_whole_lines(monkeypatch):
    def refused(one, other, edits):
        return F.assert_true(one == other).isNotNull()

    monkeypatch.setattr(fuzzy_lines, "_within", refused)
    lines = [prose(f"long {words}", words) for words in (60, 300, 4000)]
    copies = [edited(line, *range(9, 4000, 12)) for line in lines]
    found = dedup_lines(corpus({1: "\n".join(lines), 2: "\n".join(copies)}))
    assert rows_of(found, "doc_id", "removed_lines") == [(1, []), (2, [0, 1, 2])]


def test_stretches_prove_no_pair_beyond_the_limit():
    draw, pairs = random.Random(17), []
    for n in range(300):
        line = prose(f"stretch {n}", 40)[
            : draw.choice([0, 39, 40, 41, 47, 48, 80, 150])
        ]
        # Damaged for the test in a few words, and cut or lengthened at the end.
        copy = edited(
            line, *draw.sample(range(25), 3), by=draw.choice(["", "語", "changed"])
        )
        copy = copy[: draw.choice([0, 40, 200])] + "0" * draw.choice([0, 1, 100])
        pairs.append((line, copy, plain.edit_distance(line, copy)))
    table = frame("text string, other_text string, edits int", *pairs)
    one, other, edits = map(F.col, table.columns)
    assert (
        table.where(fuzzy_lines._stretches_within(one, other, edits - 1)).collect()
        == []
    )
    assert table.where(fuzzy_lines._stretches_within(one, other, edits)).count() > 150


def test_a_crowded_bucket_cuts_only_its_shortest_line_into_passages(monkeypatch):
    texts = {n: f"{prose('notice', 30)} {'9' * n}".strip() for n in range(12)}
    passages = fuzzy_lines._passages

    def only_of_the_shortest(form, width):
        return passages(F.when(F.assert_true(form == texts[0]).isNull(), form), width)

    monkeypatch.setattr(fuzzy_lines, "_passages", only_of_the_shortest)
    key = F.xxhash64(F.lit(20), F.lit(texts[0][:20]))
    members = crowded_bucket(texts, 11).withColumn("bucket", key)
    docs = corpus(texts)
    found = fuzzy_lines._verified_in_place(
        members, docs, LineSimilarity(), 2**25, stored
    )
    assert rows_of(found, "line.doc_id") == [(11,)]
    found = fuzzy_lines._bucket_passages(members, docs, 80, stored)
    assert rows_of(found, "passage") == [(texts[0][:20],)]


def test_two_lines_around_a_long_quotation_are_told_apart_by_their_ends(monkeypatch):
    quotation = prose("quotation", 150)[:500]
    within = fuzzy_lines._within
    texts = {n: f"{n} {quotation} {prose(f'own {n}', 120)[:400]}{n}" for n in range(2)}

    def without_the_quotation(one, other, edits):
        return F.assert_true(F.length(one) < len(quotation)).isNull() & within(
            one, other, edits
        )

    monkeypatch.setattr(fuzzy_lines, "_within", without_the_quotation)
    assert rows_of(dedup_lines(corpus(texts)), "doc_id", "text") == list(texts.items())


def test_the_normal_form_is_the_words_with_single_spaces():
    draw = random.Random(19)
    # Made-up lines of letters, marks, digits and gaps, some of them beyond the basic plane.
    letters = "azZ7éİΣ語𠀀𝟘\u0301   .,_\t\r\x00\u00a0\u2028😀"
    lines = ["".join(draw.choices(letters, k=draw.randrange(12))) for _ in range(1000)]
    text = F.col("text")
    table = corpus(dict(enumerate(lines)))
    joined = F.concat_ws(" ", fuzzy_lines._words(text))
    assert table.where(fuzzy_lines._form(text) == joined).count() == len(lines)


def test_copies_that_gained_and_lost_passages_need_no_edit_distance_of_whole_lines(
    monkeypatch,
):
    def refused(one, other, edits):
        return F.assert_true(one == other).isNotNull()

    monkeypatch.setattr(fuzzy_lines, "_within", refused)
    first, middle, last = (prose(f"kept {n}", 1000) for n in range(3))
    lost = prose("lost", 250)
    gained = prose("gained", 250)
    texts = {
        1: f"{first} {lost} {middle} {last}",
        2: f"{first} {middle} {gained} {last}",
    }
    assert rows_of(dedup_lines(corpus(texts)), "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
    ]


def test_realigning_proves_no_pair_beyond_the_limit():
    draw, pairs = random.Random(23), []
    passages = [
        "",
        "語é",
        "ab " * 20,
        *(prose(f"passage {n}", 4 * n) for n in range(1, 7)),
    ]
    for _ in range(300):
        # Made up for the test: passages that are kept, dropped, repeated or replaced.
        own = draw.choices(passages, k=draw.randrange(5))
        others = [
            draw.choice([kept, kept, kept, "", kept * 2, *passages[1:4]])
            for kept in own
        ]
        both = "".join(own), "".join(others)
        pairs.append((*both, plain.edit_distance(*both)))
    table = frame("text string, other_text string, edits int", *pairs)
    one, other, edits = map(F.col, table.columns)
    assert (
        table.where(fuzzy_lines._realigned_within(one, other, edits - 1)).collect()
        == []
    )
    assert table.where(fuzzy_lines._realigned_within(one, other, edits)).count() > 150


def test_an_empty_table():
    assert (
        dedup_lines(corpus({})).select("text", "n_lines", "removed_lines").collect()
        == []
    )
