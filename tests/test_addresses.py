"""Tests for resolving raw addresses to buildings, using synthetic addresses."""

import re
from collections import Counter, defaultdict

from emberlake.queries.incidents import address_matching, callout_buildings
from emberlake.reports.addresses import match_callouts, resolve_addresses
from tests.support import make_df, read_rows, rows_of

ADDRESS_VARIANTS = {
    "12 ELM STREET": [
        "12 Elm Street",
        " 12  ELM  st. ",
        "12 Elm St, rear",
        "Flat 2, 12 Elm Street",
        "Unit 4 - 12 Elm St north gate",
        "apt 7 12 Elm St",
        "rear of 12 Elm Street",
        "Café Lumo 12 Elm Street, 2nd floor",
        "down the lane, " * 2000 + "12 Elm Street",
        '12 Elm Street, flat "B",\nupstairs',
        "12 Elm Street\nsecond gate",
        "12 Elm Street \\ dock 2",
        '12 Elm Street "the annex"',
        "12 Elm Street 北門",
        "12 Élm St #4",
        "12 Elm St apt 4 by the lane",
        "12 Elm Street, " + "behind the shed " * 2000,
    ],
    "13 ELM STREET": ["13 Elm Street"],
    "12 ELM AVENUE": ["12 Elm Av", "12 elm ave"],
    "12 ELMS STREET": ["12 Elms Street", "12 Elm's St"],
    "12 ELM STREET NORTH": ["12 Elm St N", "12 Elm Street North", "12 Elm St N apt 4"],
    "1 ST MARY STREET": ["1 St. Mary St.", "1 ST MARY STREET"],
    "5 WEST PARK PLAZA DRIVE": ["5 W Park Plaza Dr", "5 West Park Plaza Drive (rear)"],
    "9 BROADWAY": ["9 Broadway", "9 broadway, side door", "9 Broadway apt 4"],
    "99 OAK AVENUE": ["Flat 2, 99 Oak Avenue"],
    "100 STATE HIGHWAY 1": ["100 State Highway 1"],
    "100 STATE HIGHWAY 35": ["100 State Highway 35", "100 state hwy. 35 #2"],
    "7 ROUTE 9 WEST": ["7 Rte 9 W", "7 Route 9 West"],
    "3 LEWIS AND CLARK DRIVE": ["3 Lewis and Clark Dr"],
    "8 NORTH GATE ROAD": ["8 North Gate Rd, north gate"],
    "4 17TH STREET": ["4 17th St"],
    "ELM STREET & OAK AVENUE": [
        "Elm St/Oak Av",
        "Oak Avenue & Elm Street",
        "corner of Oak Av and Elm St",
    ],
    None: ["", " ", "?", "unknown"],
}


def test_groups_address_variants_without_merging_distinct_buildings(spark):
    address_rows = [
        (address,) for variants in ADDRESS_VARIANTS.values() for address in variants
    ]
    incidents_df = make_df(spark, [*address_rows * 2, (None,)], "address string")
    assert rows_of(resolve_addresses(incidents_df)) == sorted(
        (address, place, 2, len(variants), 2 * len(variants))
        for place, variants in ADDRESS_VARIANTS.items()
        for address in variants
    )


def test_sample_addresses_resolve_to_their_number_name_and_street_type(
    spark, sample_dir
):
    def normalize_address(address: str) -> str:
        number, name, street_type = re.findall(r"\w+", address.upper())[:3]
        return " ".join(
            [
                number,
                name,
                {"ST": "STREET", "AV": "AVENUE"}.get(street_type, street_type),
            ]
        )

    addresses = [
        row["address"] for row in read_rows(sample_dir, "incidents") if row["address"]
    ]
    totals = Counter(map(normalize_address, addresses))
    result = rows_of(
        address_matching(spark, sample_dir), "address", "place", "place_incidents"
    )
    assert result == sorted(
        (address, normalize_address(address), totals[normalize_address(address)])
        for address in set(addresses)
    )
    assert len(totals) < len(result)


def test_corrects_typos_but_preserves_known_names_and_numbers(spark):
    known_addresses = [
        "1 Maple St",
        "1 Maple St",
        "2 Maple St",
        "3 Maple St",
        "1 Marle St",
        "1 Birch Av",
    ]
    callout_addresses = [
        "1 Mapel St",
        "1 Mapple Street",
        "7 Maplw St",
        "1 Marle St",
        "11 Maple St",
    ]
    callout_addresses += [
        "Aple St/Birch Av",
        "1 Brich Av",
        "2 Brich Av",
        "unknown",
        None,
    ]
    callouts_df = make_df(
        spark, list(enumerate(callout_addresses)), "callout_id bigint, address string"
    )
    assert rows_of(
        match_callouts(
            callouts_df, make_df(spark, list(zip(known_addresses)), "address string")
        )
    ) == [
        (0, "1 MAPLE STREET", True, 2, 2),
        (1, "1 MAPLE STREET", True, 2, 2),
        (2, "7 MAPLE STREET", True, 1, 0),
        (3, "1 MARLE STREET", False, 1, 1),
        (4, "11 MAPLE STREET", False, 1, 0),
        (5, "BIRCH AVENUE & MAPLE STREET", True, 1, 0),
        (6, "1 BIRCH AVENUE", True, 1, 1),
        (7, "2 BRICH AVENUE", False, 1, 0),
        (8, None, None, None, None),
        (9, None, None, None, None),
    ]


def test_sample_callout_matches_agree_with_recorded_coordinates(spark, sample_dir):
    """Validate against crew-recorded coordinates, which matching never uses. A few are incorrect."""
    points_by_id = {
        row["callout_id"]: row["point"] for row in read_rows(sample_dir, "callout_log")
    }
    result = rows_of(callout_buildings(spark, sample_dir), "callout_id", "place")
    assert [callout_id for callout_id, _ in result] == sorted(points_by_id)
    counts_by_point = defaultdict(Counter)
    counts_by_place = defaultdict(Counter)
    for callout_id, place in result:
        if place and points_by_id[callout_id]:
            point = tuple(map(float, re.findall(r"-?[\d.]+", points_by_id[callout_id])))
            counts_by_point[point][place] += 1
            counts_by_place[place][point] += 1
    for groups in (counts_by_point.values(), counts_by_place.values()):
        agreement_count = sum(max(group.values()) for group in groups)
        assert agreement_count >= 0.96 * sum(group.total() for group in groups)
