from salesmart.llm import leaks

# Invented questions and texts.
ITEMS = [
    (1, "Tom has 3 apples and buys 5 more from Anna. How many apples does Tom now have in his basket at home?"),
    (2, "A train leaves the old station and travels for 2 hours at a steady speed of 80 miles over the northern bridge."),
    (3, None),
    (4, "Too short to tell."),
    (5, "Tom has 3 apples and buys 5 more from Anna. How many apples does Tom now have in his basket at home?"),
]
FILLER = "rain fell on the quiet market while people carried boxes to their vans "


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, item string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    return sorted((r.doc_id, r.item_id, r.same_values) for r in leaks.find_leaks(df, items).collect())


def test_finds_copies_and_other_values(spark):
    other = ITEMS[0][1].replace("Tom", "Lena").replace("3", "1,200").replace("5", "7.5").replace("Anna", "Bob")
    mixed = ITEMS[0][1].replace("Tom has", "Lena has").replace("does Tom", "does Carl").replace("Anna", "Lena")
    rows = [
        (10, FILLER + ITEMS[0][1] + FILLER, "x"),
        (11, FILLER + other, "x"),
        (12, FILLER * 40, "x"),
        (13, None, "x"),
        (14, "", None),
        (15, ITEMS[1][1].upper().lower().replace(" ", "\n") + " " + FILLER * 3000, "x"),
        (16, ITEMS[3][1], "x"),
        (10, FILLER + ITEMS[0][1] + FILLER, "x"),
        (17, mixed, "x"),
    ]
    got = found(spark, rows)
    assert (10, 1, True) in got and (11, 1, False) in got and (15, 2, True) in got
    assert (16, 4, True) in got and {d for d, _, _ in got} <= {10, 11, 15, 16, 17} and len(got) == len(set(got))


def test_values_must_correspond(spark):
    text = "In the morning 3 boats pass 3 red buoys and then 3 gulls follow the 3 boats home"
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    swapped = [text.replace("3", "4"), text.replace("3", "%d") % (4, 5, 6, 7)]
    df = spark.createDataFrame(list(enumerate(swapped)), "doc_id long, text string")
    assert [r.doc_id for r in leaks.find_leaks(df, items).collect()] == [0]


def test_items_that_share_parts_are_all_found(spark):
    # Invented questions; the second shares its middle with the first, and the last ones have no id.
    items = [
        (1, "Tom has 12 apples and buys 5 more at the old market before going home to his family."),
        (2, "Anna has 3 apples and buys 5 more at the shop. How many now?"),
        (None, "Anna has 3 apples and buys 5 more at the shop. How many now?"),
        (None, "Seven grey geese cross the frozen lake and rest beside the mill until the morning bell rings."),
    ]
    df = spark.createDataFrame([(i, FILLER + t) for i, (_, t) in enumerate(items)], "doc_id long, text string")
    got = leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 2), (2, 2), (3, None)} and all(r.same_values for r in got)


def test_values_may_have_more_or_fewer_words(spark):
    longer = ITEMS[0][1].replace("Tom", "Tom Smith").replace("Anna", "Anna Lopez").replace("5", "5 1/2")
    # The name before the question runs into its first value.
    rows = [(20, FILLER + longer + FILLER, "x"), (21, FILLER + "said Carl. " + longer, "x"), (22, FILLER + "said Carl. " + ITEMS[0][1], "x")]
    assert found(spark, rows) == [(20, 1, False), (21, 1, False), (22, 1, True)]
    items = spark.createDataFrame([(1, longer)], "item_id long, text string")
    df = spark.createDataFrame([(0, ITEMS[0][1]), (1, longer)], "doc_id long, text string")
    assert sorted((r.doc_id, r.same_values) for r in leaks.find_leaks(df, items).collect()) == [(0, False), (1, True)]


def test_copies_of_short_items_and_of_those_full_of_values_are_found(spark):
    # Invented questions.
    items = [
        (1, "Tom paid 30 dollars, Ann paid 45 dollars, Bob paid 20 dollars and Eve paid 15 dollars. Who paid most?"),
        (2, "Tom paid 31 dollars, Ann paid 46 dollars, Bob paid 21 dollars and Eve paid 16 dollars. Who paid most?"),
        (3, "Which river flows through Vienna?"),
        (4, "Ann Lee 7 kg, Bob Ray 9 kg: who lifts?"),
    ]
    rows = [(i, FILLER + "Later Carl. " + t + " " + FILLER) for i, t in items] + [(5, "Which river flows through Prague? " + FILLER)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in got) == [(i, i, True) for i in (1, 2, 3, 4)]


def test_copies_in_other_case_are_found(spark):
    # Invented questions.
    items = [
        (1, ITEMS[0][1]),
        (2, "Tom paid 30 dollars, Ann paid 45 dollars, Bob paid 20 dollars and Eve paid 15 dollars. Who paid most?"),
        (3, "Near Vienna Carl Anders met Lena Moser and Paul Gruber, who sold Bob Ray 7 kg of Tyrol Grey cheese."),
        (4, "Who painted Guernica first?"),
        (5, "Why?"),
    ]
    rows = [(10 * i + j, FILLER + t + " " + FILLER) for i, text in items[:4] for j, t in enumerate((text.lower(), text.upper()))]
    rows += [(50, "why"), (51, FILLER + "why? " + FILLER), (52, FILLER.upper() * 9), (53, ITEMS[0][1].lower().replace("3", "4"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    same = [(10 * i + j, i, True) for i in (1, 2, 3, 4) for j in (0, 1)] + [(50, 5, True), (53, 1, False)]
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in got) == same


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks.find_leaks(df, items).collect() == []
    assert leaks.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
