"""Small synthetic exports covering ties, boundary values, duplicates and malformed data."""

import datetime as dt
import random

# Synthetic strings that are deliberately malformed or on a validation boundary.
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "junk",
        "2019-01-05",
        "01/05/19",
        "13/01/2019",
        "00/10/2019",
        "02/29/2019",
    ),
    *(
        "02/29/2020",
        "02/29/1900",
        "12/31/1899",
        "01/01/2100",
        " 1/5/2019",
        "1/5/2019\n",
    ),
    *(
        "1/5/2019",
        "001/5/2019",
        "١/٥/2019",
        "04/31/2019",
        "12/31/2017",
        "1/1/2018",
        "1/0/2019",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "PENDING",
        "2019-01-05 10:00:00",
        "01/05/2019 10:00:00",
        "1/5/2019 0:10:00 AM",
    ),
    *(
        "1/5/2019 13:00:00 PM",
        "1/5/2019 1:60:00 PM",
        "1/5/2019 1:00:60 PM",
        "1/5/2019 1:0:00 PM",
    ),
    *(
        "2/30/2019 1:00:00 PM",
        "1/5/2019  1:00:00 PM",
        "1/5/2019 1:00:00 PM ",
        "1/5/2019 1:00:00PM",
    ),
    *("12/31/2019 11:59:59 pM", "1/1/2020 12:00:00 am", "1/1/1900 12:00:01 AM"),
    *("12/31/2099 11:59:59 PM", "12/28/1969 11:30:00 PM", "3/8/2020 2:30:00 AM"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "T",
        "n/a",
        "40,7",
        "1d",
        "1f",
        "0x1p3",
        "1e",
        ".",
    ),
    *(
        "1e999",
        "\t1",
        "1\n",
        "1 2",
        "٧",
        "--1",
        "1_0",
        "0",
        "-0.0",
        "0e5",
        " 7 ",
        "+7.",
        ".5",
    ),
    *("7.5", "70e-1", "2147483647", "2147483648", "-2147483648", "-3"),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "?",
    "24:00",
    "7:5",
    "07:60",
    " 7:05",
    "0:00",
    "23:59",
    "00:30",
]
EVENT_TYPES = [
    *(
        "VEHICLE ACCIDENT",
        "VEHICLE ACCIDENT: FIRE",
        "AMBULANCE: VEHICLE ACCIDENT",
        "AMBULANCE",
    ),
    *(
        "GUNFIRE",
        "fire",
        "DISPUTE",
        "DISPUTE ",
        " ",
        "VEHICLE ACCIDENT",
        "CAFÉ",
        "CAFÉ",
    ),
    *(
        'SAID "HELP", LEFT',
        "ENDS IN \\",
        '\\"',
        "TWO\nLINES",
        "CR\rONLY",
        "CR\r\nLF",
        "#1",
        '""',
    ),
    *("￿", "📱 FIRE", "null", "﻿MARK", "LONG " * 2000, "NUL,\0", "", None),
]

HOT_POINT = ("40.752134", "-73.989712")

# Timestamps near year-end, both DST transitions, the leap day and mid-2020.
BASE_TIMESTAMPS = [
    dt.datetime(2019, 3, 10, 1, 45),
    dt.datetime(2019, 11, 3, 0, 45),
    dt.datetime(2019, 12, 31, 23, 0),
    dt.datetime(2020, 2, 29, 11, 30),
    dt.datetime(2020, 6, 30, 23, 15),
    dt.datetime(2020, 12, 31, 12, 0),
]
DELIVERY_TIMESTAMPS = [
    dt.datetime(2020, 6, 30, 23, 59, 59, 999999),
    dt.datetime(2020, 7, 1),
    dt.datetime(2020, 3, 8, 2, 30, 0, 123456),
    dt.datetime(2021, 1, 5),
]


def format_timestamp(moment: dt.datetime) -> str:
    return moment.strftime("%m/%d/%Y %I:%M:%S %p")


def call(
    row_id: int, moment: dt.datetime = BASE_TIMESTAMPS[0], seconds: int = 300, **columns
) -> dict:
    """Build a valid dispatch row with optional column overrides."""
    return {
        "row_id": row_id,
        "event_id": row_id,
        "incident_date": moment.strftime("%m/%d/%Y"),
        "precinct": "1",
        "typ_desc": "VEHICLE ACCIDENT",
        "disp_ts": format_timestamp(moment),
        "arrivd_ts": format_timestamp(moment + dt.timedelta(seconds=seconds)),
        "latitude": HOT_POINT[0],
        "longitude": HOT_POINT[1],
        "received_at": moment,
        **columns,
    }


def crash(
    collision_id: int, moment: dt.datetime = BASE_TIMESTAMPS[0], **columns
) -> dict:
    """Build a valid crash report with optional column overrides."""
    return {
        "collision_id": collision_id,
        "crash_date": moment.strftime("%m/%d/%Y"),
        "crash_time": f"{moment.hour}:{moment.minute:02}",
        "latitude": HOT_POINT[0],
        "longitude": HOT_POINT[1],
        "received_at": moment,
        **columns,
    }


class _ExportGenerator(random.Random):
    def moment(self) -> dt.datetime:
        offset_seconds = self.randrange(10) * 900 + self.choice(
            [0, 0, 0, 1, -1, 60, 450]
        )
        return self.choice(BASE_TIMESTAMPS) + dt.timedelta(seconds=offset_seconds)

    def point(self) -> dict:
        if self.random() < 0.35:
            return {}
        lat, lon = (float(centre) + self.uniform(-0.012, 0.012) for centre in HOT_POINT)
        if self.random() < 0.1:
            lat = self.choice([40.4956, 40.4954, 40.9155, 40.9156, lat])
            lon = self.choice([-74.2555, -74.2557, -73.6957, -73.6955, lon])
        return {"latitude": f"{lat:.7f}", "longitude": f" {lon:.7f} "}

    def spoil(
        self, row: dict, corruption_rate: float = 0.04, **edge_cases: list
    ) -> dict:
        overrides = {
            column: self.choice(values)
            for column, values in edge_cases.items()
            if self.random() < corruption_rate
        }
        return {**row, **overrides}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def call(self, row_id: int) -> dict:
        dispatched_at = self.moment()
        response_seconds = self.choice(
            [-61, -59, 0, 59, 60, 119, 599, 600, *range(100, 700, 31), 200_000]
        )
        closed_at = dispatched_at + dt.timedelta(
            seconds=self.choice([-5, 0, 1, 900, 1800, 2701, 90_000])
        )
        row = call(
            row_id,
            dispatched_at,
            response_seconds,
            event_id=self.choice([-7, row_id // 3, row_id, 2**40 * (row_id % 5)]),
            typ_desc=self.choice(EVENT_TYPES[:4] * 4 + EVENT_TYPES),
            precinct=self.choice(["1", "1", "1", "01", " ", "", None]),
            urgency=("ROUTINE", "CRITICAL", "", None)[row_id % 4],
            radio_code=("10", "10", "53", "", None)[row_id % 5],
            geo_x=(
                str(row_id % 11 * 15)
                if row_id % 4
                else EDGE_CASE_NUMBERS[row_id % len(EDGE_CASE_NUMBERS)]
            ),
            geo_y=str(row_id % 97 * 20 - 900),
            add_ts=format_timestamp(
                dispatched_at - dt.timedelta(seconds=row_id % 200 - 9)
            ),
            closng_ts=format_timestamp(closed_at),
            received_at=self.choice(DELIVERY_TIMESTAMPS),
            **self.point(),
        )
        timestamp_cases = dict.fromkeys(
            ("disp_ts", "arrivd_ts", "closng_ts"), EDGE_CASE_TIMESTAMPS
        )
        coord_cases = [*EDGE_CASE_NUMBERS, "1e300"]
        return self.spoil(
            row,
            incident_date=EDGE_CASE_DATES,
            latitude=coord_cases,
            longitude=coord_cases,
            **timestamp_cases,
        )

    def zip_call(self, item_id: int) -> dict:
        call_row = self.call(item_id)
        zip_codes = [
            "00110",
            " 00110 ",
            "00110-1234",
            "00111",
            "00112",
            "00113",
            "110",
            "00110-12",
        ]
        return {
            "item_id": item_id,
            "type_code": self.choice(["21N", " 43S", "", None]),
            "time_dispatch": call_row["disp_ts"],
            "time_arrive": call_row["arrivd_ts"],
            "zip_code": self.choice([*zip_codes, "unknown", "\t00110", "", None]),
        }

    def crash(self, collision_id: int) -> dict:
        crashed_at = self.moment()
        received_at = self.choice(DELIVERY_TIMESTAMPS)
        row = crash(collision_id, crashed_at, received_at=received_at, **self.point())
        coord_cases = dict.fromkeys(("latitude", "longitude"), EDGE_CASE_NUMBERS)
        return self.spoil(
            row,
            0.08,
            crash_date=EDGE_CASE_DATES,
            crash_time=EDGE_CASE_TIMES,
            **coord_cases,
        )

    def revision(self, revision_id: int) -> dict:
        return {
            **self.crash(self.choice([0, self.randrange(280, 330)])),
            "revision_id": revision_id,
            "change_kind": self.choice(
                ["upsert"] * 4 + ["delete"] * 2 + ["UPSERT", "", None]
            ),
            "revised_at": self.choice(DELIVERY_TIMESTAMPS),
        }

    def score(self, score_id: int) -> dict:
        row = {
            "event_type_value": f"{self.randrange(4)}.0",
            "zone": self.choice(["7", "7.0", "1108.0", str(self.randrange(150))]),
            "day_of_year": str(self.randrange(-1, 400, 20)),
            "tavg": str(self.randrange(-10, 90) / 2),
            "prcp": str(self.randrange(8) / 4),
            "accident_count": str(self.randrange(3)),
            "cluster_prediction": str(self.randrange(6)),
            "prediction": str(self.randrange(-2, 20) / 4),
            "response_time_in_minutes": str(self.choice([1, 2, 2, 2.5, 5, 9])),
            "latitude": "40.75",
            "longitude": "-73.5",
        }
        numeric_cases = [text for text in EDGE_CASE_NUMBERS if "21474" not in str(text)]
        edge_cases = {
            **dict.fromkeys(row, numeric_cases),
            "zone": EDGE_CASE_NUMBERS,
            "day_of_year": EDGE_CASE_NUMBERS,
        }
        return {"score_id": score_id, **self.spoil(row, **edge_cases)}

    def weather(
        self, date_column: str, date_format: str, columns: tuple[str, ...]
    ) -> list[dict]:
        days = [
            timestamp.date() + dt.timedelta(days=n)
            for timestamp in BASE_TIMESTAMPS
            for n in range(-3, 3)
        ]
        rows = []
        for day in self.sample(days, 32) + self.sample(days, 16):
            values = (
                self.choice(["0", "0", "0.5", ".49"]),
                str(day.month * 3 - 20),
                str(day.day),
            )
            row = dict(zip(columns, values, strict=True)) | {
                date_column: day.strftime(date_format)
            }
            edge_cases = dict.fromkeys(columns, [None, "T", "M", "-0.0"])
            rows.append(
                self.spoil(row, 0.06, **edge_cases, **{date_column: [None, "2019-1-5"]})
            )
        return [{"line_no": line_no, **row} for line_no, row in enumerate(rows)]


def _build_uploads() -> list[dict]:
    header = "CRASH DATE,LATITUDE,LONGITUDE,NOTE"
    valid_row = "1/5/2019,40.7,-73.9,"
    # Synthetic CSV lines, including deliberately malformed ones.
    lines = [
        *(
            valid_row,
            valid_row,
            "",
            "\r",
            " ",
            valid_row + "a\r",
            valid_row + "a\r\r",
            valid_row + '"a,b"',
            valid_row + '""',
        ),
        *(
            valid_row + '"a""b"',
            valid_row + 'a"b',
            valid_row + '"a"b',
            valid_row + '"open',
            valid_row + ' "a"',
            valid_row + ",",
        ),
        *(
            '"1/5/2019"," 40.7 ","-73.9",x',
            '1/5/2019,"""40.7""",-73.9,x',
            "1/5/2019,40.7",
        ),
        *(
            ",,,",
            "2/30/2019,40.7,-73.9,",
            "1/5/2019,NaN,0,",
            "﻿" + valid_row,
            valid_row + "📱 ",
        ),
        valid_row + '"' + 'a,""' * 20_000 + '"',
    ]
    body = "\n".join(lines)
    csv_texts = [
        *(None, "", header, header + "\r\n", "\n" + body, f"{header}\n{body}"),
        *(f"﻿{header}\r\n{body}\n", f"﻿﻿{header}\n{body}"),
        f'"CRASH DATE","LATITUDE",LONGITUDE,"A,B"\n{body}',
        f"CRASH DATE,LATITUDE,LONGITUDE,LATITUDE\n{body}",
        f'CRASH DATE,LATITUDE,LONGITUDE,NO"TE\n{body}',
        f"crash date,LATITUDE,LONGITUDE,NOTE\n{body}",
        "LONGITUDE,LATITUDE,CRASH DATE\r\n-73.9,40.7,1/5/2019\r\n-73.9,40.7,1/5/2019\r\r\n",
    ]
    return [
        {"file_id": n, "file_name": "a.csv", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]


def _build_areas() -> list[dict]:
    areas = [
        *(
            ("40.7521", "-73.9897", "3"),
            (" 40.75 ", "-73.98", "2.0"),
            ("40.4956", "-74.2555", "1"),
        ),
        *(
            ("80", "180", "4"),
            ("-80", "-180", "2"),
            ("40.75", "179.999", "3"),
            ("0", "0", "1"),
        ),
        *(("80.1", "0", "1"), ("0", "180.1", "1"), ("0", "0", "501"), ("0", "0", "0")),
        *(("0", "0", "1.5"), (None, "0", "1"), ("0", "east", "1")),
    ]
    columns = ("center_lat", "center_lon", "side_km")
    return [
        {"area_id": n, **dict(zip(columns, area, strict=True))}
        for n, area in enumerate(areas)
    ]


def _build_zip_profiles() -> list[dict]:
    profiles = [
        *(("00110", "8", "2.0"), ("00111", "0", "0"), ("00112", "9", "n/a")),
        *(("unknown", "4", "1"), (" 00113", "4", "1")),
    ]
    columns = (
        "jurisdiction_name",
        "count_surveyed",
        "count_receives_public_assistance",
    )
    return [dict(zip(columns, profile, strict=True)) for profile in profiles]


def build_exports(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every export.

    The data is skewed: one address, event, collision and score each account for about a third
    of the rows in their respective exports.
    """
    generator = _ExportGenerator(seed)
    crashes = [crash(0), crash(1, crash_date="12/31/2017"), crash(2, latitude="-0.0")]
    return {
        "service_calls": [generator.call(n) for n in range(900)],
        "zip_calls": generator.with_copies([generator.zip_call(n) for n in range(150)]),
        "crashes": generator.with_copies(
            [*crashes, *map(generator.crash, range(3, 300))]
        ),
        "crash_revisions": generator.with_copies(
            [generator.revision(n) for n in range(120)]
        ),
        "crash_files": _build_uploads(),
        "scored_calls": generator.with_copies([generator.score(n) for n in range(400)]),
        "weather_daily": generator.weather(
            "obs_date", "%Y-%m-%d", ("prcp", "tmin", "tmax")
        ),
        "weather_sheet": generator.weather(
            "sheet_day", "%m/%d/%Y", ("precip_in_inches", "low_in_f", "high_in_f")
        ),
        "zip_profiles": _build_zip_profiles(),
        "service_areas": _build_areas(),
    }
