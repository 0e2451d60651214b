"""Linking of records that describe one person, on people made up for the test."""

from __future__ import annotations

import random

from yardline.operators.linkage import candidate_pairs, link_records, person_details

COLUMNS = ("customer_id long, first_name string, last_name string, phone_number string, address_line1 string, "
           "city string, postal_code string, country string")


def people(count: int) -> list[tuple]:
    pick = random.Random(5)
    word = lambda n: "".join(pick.choice("abdegiklmnoprstuz") for _ in range(n)).title()
    return [(i, word(7), word(8), f"+81-{pick.randrange(10 ** 8):08d}", f"{i} {word(6)} Street", word(1), str(pick.randrange(10 ** 5)),
             "Japan") for i in range(1, count + 1)]


def linked(spark, rows: list[tuple]) -> set[tuple]:
    return {(r.id_a, r.id_b) for r in link_records(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_same_people_but_not_their_families(spark):
    rows = people(300)
    again = [(1000 + i, last.upper(), f" {first[:2]}{first[3:]}", phone.replace("-", " "), None, None, None, None)
             for i, first, last, phone, *_ in rows[:60]]
    family = [(2000 + i, other[1], last, phone, *home) for (i, _, last, phone, *home), other in zip(rows[100:160], rows[200:])]
    nobody = [(3000 + i, *[None] * 7) for i in range(3)] + [(3010 + i, "", " ", "-", "", "", "", "") for i in range(3)]
    assert linked(spark, rows + again + family + nobody) == {(i, 1000 + i) for i in range(1, 61)}


def test_shared_phone_of_a_crowd(spark):
    rows = [(i, first, last, "000", *home) for i, first, last, _, *home in people(400)]
    copies = [(5000 + i, *rows[7][1:]) for i in range(200)]
    pairs = candidate_pairs(person_details(spark.createDataFrame(rows + copies, COLUMNS)), crowd=20)
    found = {(r.id_a, r.id_b) for r in pairs.collect()}
    assert {(8, 5000 + i) for i in range(200)} <= found
    assert len(found) < 600


def test_no_records(spark):
    assert linked(spark, []) == set()
