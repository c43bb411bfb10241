from pyspark.sql import functions as F

from tessera.functions.text import ngrams, normalize_words, split_sentences
from tessera.operators.scan import running_count
from tessera.plans.phrases import count_ngrams, ngram_occurrences, sentences, top_ngrams
from tessera.sources.text import paragraphs


def _sentences(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(F.transform(split_sentences(F.col("t")), lambda s: normalize_words(s)).alias("w")).collect()[0]
    return [list(w) for w in row.w]


def test_sentence_and_word_rules(spark):
    assert _sentences(spark, "Red fox. Red fox runs") == [["red", "fox"], ["red", "fox", "runs"]]
    assert _sentences(spark, "It ends.\r\nNew line") == [["it", "ends", "new", "line"]]
    assert _sentences(spark, "Dr. Who? No") == [["dr"], ["who", "no"]]
    assert _sentences(spark, "Café isn't") == [["caf", "isn", "t"]]
    assert _sentences(spark, "!!!") == [[]]
    assert _sentences(spark, "Hi. . Yo") == [["hi"], ["yo"]]


def test_ngrams_stay_inside_sentences(spark):
    paras = spark.createDataFrame([(1, 0, "Red fox. Red fox runs")], "book_id long, para_no int, text string")
    counts = {(r.n, r.ngram): r.cnt for r in count_ngrams(ngram_occurrences(sentences(paras))).collect()}
    assert counts[(2, "red fox")] == 2
    assert counts[(2, "fox runs")] == 1
    assert (2, "fox red") not in counts
    assert counts[(3, "red fox runs")] == 1
    assert not any(n == 4 for n, _ in counts)


def test_ngram_expression_handles_short_and_empty_sentences(spark):
    df = spark.createDataFrame([(["a"],), ([],), (["a", "b", "c"],)], "words array<string>")
    got = sorted((r.n, r.ngram) for r in df.select(F.inline(ngrams(F.col("words")))).collect())
    assert got == [(1, "a"), (1, "a"), (1, "b"), (1, "c"), (2, "a b"), (2, "b c"), (3, "a b c")]


def test_top_ngrams_break_ties_by_code_point(spark):
    counts = spark.createDataFrame([(1, "b", 3), (1, "a", 3), (1, "c", 5), (1, "é", 3), (2, "x y", 1)], "n int, ngram string, cnt long")
    got = [(r.n, r.rnk, r.ngram) for r in top_ngrams(counts, k=3).orderBy("n", "rnk").collect()]
    assert got == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "x y")]


def test_paragraphs_split_at_empty_lines_only(spark):
    rows = [
        (1, 0, ""), (1, 1, "One a"), (1, 2, "one b "), (1, 3, ""), (1, 4, ""), (1, 5, "Two"), (1, 6, "   "), (1, 7, "two c"),
        (2, 0, "Only"), (2, 1, ""),
    ]
    lines = spark.createDataFrame(rows, "book_id long, line_no int, text string")
    got = sorted((r.book_id, r.para_no, r.text) for r in paragraphs(lines).collect())
    assert got == [(1, 0, "One a\r\none b "), (1, 1, "Two\r\n   \r\ntwo c"), (2, 0, "Only")]


def test_running_count_matches_brute_force_across_blocks(spark):
    rows = [(b, i, (i * 7 + b) % 3 == 0) for b in range(3) for i in range(0, 50, 1 + b)]
    df = spark.createDataFrame(rows, "g int, pos int, f boolean")
    got = {(r.g, r.pos): r.before for r in running_count(df, ["g"], "pos", F.col("f"), "before", block=4).collect()}
    for g, pos, _ in rows:
        assert got[(g, pos)] == sum(1 for g2, p2, f2 in rows if g2 == g and p2 < pos and f2)


def test_paragraph_keys_across_small_blocks(spark):
    import random

    from tessera.sources.text import paragraph_keys

    rnd = random.Random(4)
    rows = []
    for book in range(3):
        for no in range(60):
            rows.append((book, no, rnd.choice(["", "", "x", "y", " "])))
    lines = spark.createDataFrame(rows, "book_id long, line_no int, text string")
    got = {(r.book_id, r.line_no): r.para_no for r in paragraph_keys(lines, block=7).collect()}
    expected = {}
    for book in range(3):
        para, prev_empty = -1, True
        for b, no, text in rows:
            if b != book:
                continue
            if text == "":
                prev_empty = True
                continue
            if prev_empty:
                para += 1
            prev_empty = False
            expected[(book, no)] = para
    assert got == expected


def test_ordered_cumsum_matches_brute_force(spark):
    from tessera.operators.scan import ordered_cumsum

    rows = [(g, float(v), (v * 3) % 5 + 1) for g in ("a", "b", "c") for v in range(0, 90, 1 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(5)
    got = {(r.g, r.v): (r.cum, r.total) for r in ordered_cumsum(df, "g", "v", "w").collect()}
    for g, v, _ in rows:
        mine = [w for g2, v2, w in rows if g2 == g]
        assert got[(g, v)] == (sum(w for g2, v2, w in rows if g2 == g and v2 <= v), sum(mine))


def test_manifest_and_record_readers(spark, scratch):
    import os

    from tessera.sources.text import read_manifest, read_records

    a, b, m, book = (os.path.join(scratch, n) for n in ("a.txt", "b.txt", "m.txt", "book.txt"))
    with open(a, "w") as f:
        f.write("x\ny\n")
    with open(b, "w") as f:
        f.write("z\n")
    with open(m, "w") as f:
        f.write(f" {a}\t\n{b}  \n{a}\n\n")
    assert sorted(r.value for r in read_manifest(spark, m).collect()) == ["x", "y", "z"]
    with open(book, "w", newline="") as f:
        f.write("One\r\ntwo\r\n\r\nThree\r\n\r\n")
    assert [r.value for r in read_records(spark, book).collect()] == ["One\r\ntwo", "Three"]


def test_line_ngrams_equal_those_of_paragraphs(spark):
    import random

    from tessera.plans.phrases import line_ngrams

    draw = random.Random(6)
    pieces = ["a", "b", "c. ", "d.", " ", "Éa", ". ", "e f g h", ""]
    rows = [(1, no, " ".join(draw.choices(pieces, k=draw.randrange(4)))) for no in range(300)]
    rows += [(2, no, f"w{no % 5}") for no in range(200)]  # a book without an empty line
    lines = spark.createDataFrame(rows, "book_id long, line_no int, text string")
    want = count_ngrams(ngram_occurrences(sentences(paragraphs(lines))))
    for block in 7, 1 << 14:
        found = count_ngrams(line_ngrams(lines, block=block))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert line_ngrams(lines.limit(0)).count() == 0


def test_large_text_files_are_read_in_order_by_several_tasks(spark, scratch):
    from tessera.sources.text import read_lines

    with open(f"{scratch}/book.txt", "w", newline="") as f:
        f.write("".join(f"line {i}\r\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_lines(spark, scratch)
        assert lines.select("line_no").distinct().count() == 5000
        assert [r.text for r in lines.orderBy("line_no").collect()] == [f"line {i}" for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_manifest_files_lie_under_a_folder_and_may_be_missing(spark, scratch):
    import os

    from tessera.sources.text import read_manifest

    os.makedirs(f"{scratch}/in/a")
    for name, text in ("in/a/1.json", "one\n"), ("in/a/2.json", "two\n"), ("list", "a/1.json \n\na/1.json\na/none.json\n"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    assert [r.value for r in read_manifest(spark, f"{scratch}/list", f"{scratch}/in").collect()] == ["one"]
