import random
from collections import defaultdict

from portledger.llm.first_holders import LOCATION_SCHEMA, join_first_occurrences
from portledger.session import override_sql_conf
from tests.support import collect_rows, table

PIECES_SCHEMA = f"piece {LOCATION_SCHEMA}, signatures array<bigint>"


def test_first_occurrences_match_sequential_scan(spark):
    rng = random.Random(1)
    hot_signature, *other_signatures = (rng.getrandbits(64) - 2**63 for _ in range(900))
    locations = [
        (doc_id, start) for doc_id in range(-50, 50) for start in (0, 7, 2**40)
    ]
    pieces = [
        (location, [hot_signature, *rng.sample(other_signatures, rng.randrange(12))])
        for location in locations
    ]

    first_occurrences, expected = {}, defaultdict(set)
    for location, signatures in pieces:
        for signature in signatures:
            if first_occurrences.setdefault(signature, location)[0] < location[0]:
                expected[location, first_occurrences[signature]].add(signature)

    with override_sql_conf(spark, {"spark.portledger.chunkBytes": "512"}):
        actual = collect_rows(
            join_first_occurrences(
                table(spark, PIECES_SCHEMA, rng.sample(pieces, len(pieces)))
            )
        )
    assert {
        (tuple(piece), tuple(source)): set(shared) for piece, source, shared in actual
    } == expected
    assert len(actual) == len(expected)


def test_does_not_pair_pieces_of_same_document(spark):
    assert (
        join_first_occurrences(
            table(spark, PIECES_SCHEMA, [((1, 0), [5]), ((1, 9), [5]), ((2, 0), [6])])
        ).collect()
        == []
    )
