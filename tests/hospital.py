"""A small hospital dataset covering edge cases such as nulls, duplicates, bad values and key skew.

All names, codes and corrupted values are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from wardledger.plans.claim_feed import HEADER

WALK_IN = "P0"
RESENT_CLAIM = "C1"
MUCH_BILLED_CLAIM = "C2"

DEPARTMENTS = [
    "Heart",
    "heart",
    "Heart ",
    'Ear, "Nose"',
    "Rééducation",
    "😀 Ward",
    "Ａ Ward",
    None,
]
PAYERS = ["Alder", "Birch, Elm & Co", "Ösk", "back\\slash", "two\nlines", None]
CODES = ["0011", "11", "9K", "unlisted", None]
STATUSES = ["Settled", "Open", "open", "In Appeal", "Waived", None]
GENDERS = ["M", "F", " m\t", "f\u00a0", "\u2003F", "male", "Ｍ", " ", None]
INVALID_DATES = [
    "2023-02-30",
    "2023-4-05",
    "2023-04-05 ",
    "2023-04-05\n",
    "05/04/2023",
    "2023",
    None,
]

VALID_LINE = (
    "C9,P1,Heart,DX1,0011,2023-01-01,2023-01-03,2.0,Alder,100.50,-80,0,1.0,Heart"
)
FEED_LINES = [
    HEADER,
    "",
    VALID_LINE,
    VALID_LINE,
    VALID_LINE.replace("Heart", '"Ear, ""Nose"""'),
    VALID_LINE.replace("DX1", '"' + 'long, ""remark"" ' * 3000 + '"'),
    VALID_LINE.replace("DX1", '"NA"').replace("2.0", "nan").replace("Alder", " na "),
    VALID_LINE.replace("100.50", '"7"').replace("P1", '""'),
    "," * 13,
    VALID_LINE + ",extra",
    VALID_LINE.rpartition(",")[0],
    VALID_LINE.replace("DX1", '"unclosed'),
    VALID_LINE.replace("DX1", 'in"side'),
    VALID_LINE.replace("DX1", '"closed" early'),
    " ",
    HEADER + " ",
    *[
        VALID_LINE.replace("100.50", n)
        for n in ("$88.10", "1e3", ".5", "5.", "+5", " 5", "٥")
    ],
    *[VALID_LINE.replace("1.0", flag) for flag in ("yes", "2", "1.00", "-0")],
    VALID_LINE.replace("100.50", "x").replace("1.0", "yes"),
    HEADER,
]


def make_edge_case_tables(seed: int = 7, n_claims: int = 900) -> dict[str, list[dict]]:
    """Generate edge-case tables with skewed keys.

    About a third of the rows share one patient ID, claim ID, MRN or screening tool.
    """
    rng = random.Random(seed)
    claims = _make_claims(rng, n_claims)
    return {
        "patients": _make_patients(rng),
        "claims": claims,
        "billing": _make_billing(rng, claims),
        "screenings": _screenings(rng, n_claims),
        "claim_feed": [
            {
                "line_id": 100 + i,
                "file_name": "clinic.csv",
                "line_no": i,
                "line_text": text,
            }
            for i, text in enumerate(FEED_LINES, start=1)
        ],
        "procedure_fees": [
            {"cpt_code": code, "fee": 101.35 * 2**i} for i, code in enumerate(CODES[:3])
        ],
        "payer_rates": [
            {"payer_type": p, "rate": r} for p, r in zip(PAYERS, [0.35, 0.8, 0.87])
        ],
    }


def _make_patients(rng: random.Random) -> list[dict]:
    def draw_flag() -> int | None:
        return rng.choice([0, 0, 0, 1, None])

    identities = [(WALK_IN, "M0")] + [(f"P{n}", f"M{n}") for n in range(1, 60)]
    identities += [(f"P{60 + n // 2}", f"M{60 + (n + 1) // 2}") for n in range(24)]
    identities += [(f"P{rng.randrange(75, 95)}", "M-shared") for _ in range(45)]
    identities += [
        (None, "M200"),
        (None, None),
        ("P3", None),
        ("P96", None),
        ("P4", "P5"),
    ]
    row_seqs = rng.sample(range(10, 1000), len(identities))
    return [
        {
            "row_seq": row_seq,
            "patient_id": patient_id,
            "mrn": mrn,
            "name": rng.choice(
                ['Ann "Q", Jr\\', " padded ", "Ñuño", "x" * 5000, "a\r\nb", None]
            ),
            "age": rng.choice(
                [*range(18, 96, 7), 30, 31, 64, 65, 75, 76, 17, 96, -1, None]
            ),
            "gender": rng.choice(GENDERS),
            "state": rng.choice(["QB", "ZV", None]),
            "insurance_type": rng.choice(PAYERS),
            "bmi": rng.choice(
                [18.5, 18.55, 25.0, 25.05, 30.0, 30.1, 27.35, 1.7, 440.0, None]
            ),
            "has_diabetes": draw_flag(),
            "has_hypertension": draw_flag(),
            "is_smoker": draw_flag(),
            "registration_date": rng.choice(
                ["2020-02-29", "2011-12-30", *INVALID_DATES]
            ),
        }
        for row_seq, (patient_id, mrn) in zip(row_seqs, identities, strict=True)
    ]


def _make_claims(rng: random.Random, n_claims: int) -> list[dict]:
    def format_or_corrupt_date(day: date) -> str | None:
        return day.isoformat() if rng.random() < 0.93 else rng.choice(INVALID_DATES)

    claims = []
    for row_seq in rng.sample(range(10, 10 * n_claims), n_claims):
        year_start = date(rng.choice([2021, 2023, 2023, 2024]), 1, 1)
        admission_date = year_start + timedelta(rng.randrange(250))
        discharge_date = admission_date + timedelta(
            rng.choice([0, 1, 2, 3, 5, 9, 30, -2, 200])
        )
        charge = round(rng.uniform(50, 400) * rng.choice([1] * 60 + [5, 30, 900]), 2)
        claims.append(
            {
                "row_seq": row_seq,
                "claim_id": _draw_skewed_key(
                    rng, RESENT_CLAIM, f"C{rng.randrange(3, 3 * n_claims)}"
                ),
                "patient_id": _draw_skewed_key(rng, WALK_IN, f"P{rng.randrange(100)}"),
                "department": rng.choice(DEPARTMENTS),
                "icd10_primary": rng.choice(["DX1", "DX2", 'free, "text"', None]),
                "cpt_code": rng.choice(CODES),
                "admission_date": format_or_corrupt_date(admission_date),
                "discharge_date": format_or_corrupt_date(discharge_date),
                "length_of_stay": rng.choice([1.0, 2.5, None]),
                "payer_type": rng.choice(PAYERS),
                "charge_amount": rng.choice([charge] * 12 + [100.0, 0.0, -25.5, None]),
                "reimbursed_amt": rng.choice(
                    [round(charge * rng.random(), 2)] * 6 + [81.08, None]
                ),
                "claim_denied": rng.choice([0, 0, 0, 1, None]),
                "readmit_30day": rng.choice([0, 0, 0, 1, None]),
                "attending_dept": rng.choice(DEPARTMENTS),
                "received_at": datetime(2023, 1, 1)
                + timedelta(hours=6 * rng.randrange(2900)),
            }
        )
    claims[0].update(claim_id=MUCH_BILLED_CLAIM, patient_id=WALK_IN, readmit_30day=1)
    claims[1].update(claim_id=None, patient_id=WALK_IN, row_seq=1)
    return claims


def _make_billing(rng: random.Random, claims: list[dict]) -> list[dict]:
    postings = []
    for claim in rng.choices(
        [c for c in claims if c["claim_id"] != RESENT_CLAIM], k=len(claims)
    ):
        posted_at = claim["received_at"] + timedelta(
            rng.choice([-15, -14, 0, 0, 30, 90, 91])
        )
        posting = {
            "claim_id": _draw_skewed_key(
                rng, MUCH_BILLED_CLAIM, rng.choice([claim["claim_id"]] * 9 + ["C0"])
            ),
            "billing_status": rng.choice(STATUSES),
            "payment_delay_days": rng.choice(
                [-3.0, 0.0, float(rng.randrange(90)), None]
            ),
            "write_off_amount": rng.choice([0.0, 0.0, 12.35, -4.1, None]),
            "posted_at": posted_at + timedelta(microseconds=rng.choice([0, 0, 1])),
        }
        postings += [posting] * rng.choice([1, 1, 1, 2])
    return postings


def _screenings(rng: random.Random, n_claims: int) -> list[dict]:
    screenings = []
    for screening_id in range(4 * n_claims):
        tool = rng.choice(["fine", "fine", "stepped", "flat", None])
        risk = {"stepped": rng.randrange(11) / 10, "flat": 0.5}.get(
            tool, rng.random() ** 9
        )
        screening = {
            "screening_id": screening_id,
            "claim_id": _draw_skewed_key(
                rng, MUCH_BILLED_CLAIM, f"C{rng.randrange(3 * n_claims)}"
            ),
            "tool": tool,
            "risk": rng.choice([risk] * 20 + [None]),
        }
        screenings += [screening] * rng.choice([1, 1, 1, 2])
    single_class_row = {
        "screening_id": -1,
        "claim_id": MUCH_BILLED_CLAIM,
        "tool": "once",
        "risk": 0.9,
    }
    return [*screenings, single_class_row]


def _draw_skewed_key(
    rng: random.Random, hot_key: str, other_key: str | None
) -> str | None:
    return rng.choices([hot_key, other_key, None], weights=[33, 64, 3])[0]
