"""Edge-case rows for every raw table. All names, addresses and malformed values are synthetic test data."""

from datetime import date, datetime, timedelta

NOW = datetime(2026, 6, 16)
INFINITY, NAN = float("inf"), float("nan")
NUMBERS = [
    "1",
    " +7 ",
    "-0",
    ".5",
    "5.",
    "1e3",
    "1E-2",
    "1e999",
    "12,5",
    "NaN",
    "1d",
    "0x10",
    "2147483648",
    "\t1",
    "",
    " ",
    None,
]
DATES = [
    "2026-03-01",
    " 2026-03-08 ",
    "2026-02-30",
    "2026-3-1",
    "2026-03-01T00:00:00",
    "2026-03-01\n",
    "",
    None,
]
TIMESTAMPS = [
    "2026-03-08T02:30:00",
    "2026-03-01",
    "2026-03-01 23:59:59.999999Z",
    "2026-03-01T00:10:00+05:30",
    "2026-03-01T23:50:00-00:30",
    "2026-03-01T00:00:00.5-18:00",
    "2026-03-01T00:00:00+18:01",
    "2026-03-01T24:00:00",
    "2026-03-01T10:00:60",
    "2026-02-29",
    "2026-03-01Z",
    "2026-03-01T10:00",
    " 2026-03-01",
    "2026-03-01\n",
    "2026-03-01T10:00:00.1234567",
    "2026-06-20T00:00:00",
    "x+9:999",
    "",
    None,
]
ACCOUNTS = [
    "Zeta",
    "Zeta!",
    "Zeta Labs",
    "Zed Zeta Labs",
    "Z",
    "Ζήτα",
    "7 Seas",
    'Say "when",\r\nLtd\\',
]
PARENT_ACCOUNTS = ["Zeta!", " Zeta Labs ", "Zeta!", "Zeta", "Z", "nobody", "", None]
COMPANIES = [
    "ZETA",
    "zeta labs inc",
    "Zet",
    "zoo zeta labs",
    "zeta l",
    "Ζήτα",
    "7",
    "7  seas",
    "z " * 900,
    "!!",
    "",
    None,
]
EMAILS = [
    "a@zeta.example",
    " A@Zeta.example\t",
    "nobody",
    "a@.example",
    "a@b@c",
    " ",
    "",
    None,
]
STAGES = ["Won", "Lost", "Engaging", "Prospecting", "won", "Won ", None]


def _cycle(values: list, index: int):
    return values[index % len(values)]


def _make_deal(index: int) -> tuple:
    return (
        _cycle(["Ödd Agent", "stranger", None], index),
        _cycle(["GTXPro GTXPro", "gtxpro", None], index),
        _cycle([*ACCOUNTS[:4], " Zeta ", " ", None], index // 2),
        _cycle(STAGES, index),
        _cycle(DATES, index),
        _cycle(DATES, index // 3),
        _cycle(NUMBERS, index),
    )


def _make_review(index: int) -> dict:
    reported_at = NOW - timedelta(
        hours=_cycle([0, 0, 24, 168, 168, 168.5, 169, 336], index)
    )
    sli_metrics = [
        {"name": None, "status": "degraded"},
        None,
        {"name": "unknown", "status": "degraded"},
        {"name": "x"},
    ]
    timeline = [
        None,
        {
            "timestamp_utc": _cycle(TIMESTAMPS, index),
            "event_type": "Health_Signal",
            "summary": "RETRY",
        },
        {
            "timestamp_utc": _cycle(TIMESTAMPS, index + 1),
            "event_type": "pattern_detected",
            "summary": "Acknowledge incident",
        },
    ]
    return {
        "report_id": -1 - index,
        "service": "odd",
        "reported_at": reported_at,
        "health_report": _cycle(
            [{"overall_status": "degraded"}, {"overall_status": "UNHEALTHY"}, {}, None],
            index,
        ),
        "dashboard_report": _cycle(
            [{"sli_metrics": sli_metrics}, {"operational_status": "degraded"}, None],
            index,
        ),
        "dispatch_report": _cycle([{"incident_webhook_configured": True}, None], index),
        "incident_timeline": _cycle([timeline, timeline, timeline, [], None], index),
    }


MODEL_RESPONSES = [
    '{"template_key": "Sales Team Performance\\n", "offices": ["Orvane", "", null, "orvane"], "explanation": " "}',
    '{"template_key": "Pipeline Velocity", "offices": "Orvane", "explanation": 1}',
    '{"template_key": "Pipeline Velocity"} as asked',
    '[{"template_key": "Pipeline Velocity"}]',
    '{"Template_Key": "Pipeline Velocity"}',
    '{"template_key": "Pipeline Velocity",}',
    '{"template_key": "Pipeline Velocity", "explanation": "not ,}"}',
    '{"template_key": 1, "offices": ["Orvane", "Élsmark", "Orvane"], "template_key": "Pipeline Velocity"}',
    '{"template_key": "Pipeline Velocity", "confidence": -Infinity}',
    "",
    None,
]

EDGE_CASE_ROWS = {
    "crm_accounts": [
        (
            name,
            _cycle([" ÉDUCATION ", "", "State ", None], i),
            *(_cycle(NUMBERS, i + j) for j in (0, 3, 9)),
            None,
            parent,
        )
        for i, (name, parent) in enumerate(zip(ACCOUNTS, PARENT_ACCOUNTS))
    ],
    "crm_products": [
        ("GTX Pro GTX Pro", None, "a lot"),
        ("#\ufeff\0", '""', "\r"),
        ('"', '\\"', "😀\n\n"),
    ],
    "crm_sales_teams": [("Ödd Agent", " ", ""), ("\tÖDD AGENT", "", "Unknown")],
    "crm_opportunities": [(f"odd-{i}", *_make_deal(i)) for i in range(60)],
    "crm_opportunity_extracts": [
        (f"odd-{i}", extract_date, *_make_deal(i + offset * (i % 2)))
        for offset, extract_date in enumerate(
            [date(2026, 5, 26), date(2026, 6, 2), date(2026, 6, 9)]
        )
        for i in range(50, 70)
        if i % 5 != offset
    ],
    "lead_events": 2
    * [
        (
            _cycle(
                [
                    f"odd-{i // 3}",
                    f"odd-{i}",
                    f"odd-{i // 3} ",
                    f"odd-{i // 5}",
                    "",
                    f"odd-{i // 2}",
                    None,
                ],
                i,
            ),
            _cycle(COMPANIES, i),
            _cycle(EMAILS, i // 2),
            _cycle(["", None, "all"], i),
            _cycle(["", None], i // 4),
            None,
            _cycle(TIMESTAMPS, i),
            NOW - timedelta(hours=3 * i),
        )
        for i in range(400)
    ],
    "ingestion_audit": [
        ("on the limit", NOW - timedelta(hours=2), None, "success", None),
        (
            "past the limit",
            NOW - timedelta(hours=2, microseconds=1),
            1,
            "success",
            None,
        ),
        ("from the future", NOW + timedelta(hours=1), 1, "success", None),
        ("never loaded", NOW, 1, "Success", None),
    ],
    "query_history": [
        (
            f"odd-{i}",
            _cycle(["", "LEFT JOINleft join left  join é inner join", None], i),
            _cycle([" odd\t", "ODD", " ", None, "stg_CRM_odd"], i),
            _cycle(["\n", None], i),
            _cycle(["", None, " "], i),
            _cycle(["MACROS/x", None], i),
            _cycle(["prod", "Dev", "ci", None], i),
            NOW - timedelta(days=i % 35),
            _cycle([-5, None, 0, 10**9], i),
            _cycle([-1, None, 10**14, 100_000], i),
            _cycle([0, None, 1, -1, 7], i),
            _cycle([NAN, INFINITY, -1.0, None, 15.0, 0.0, 15.0], i),
            _cycle([0.0, -INFINITY, None], i),
        )
        for i in range(140)
    ],
    "service_runs": 2
    * [
        (
            -1 - i,
            f"odd-{i % 7}",
            datetime(2026, 3, 2, 12) if i < 40 else NOW - timedelta(days=7),
            _cycle(TIMESTAMPS, i),
            _cycle([7200.0, 10800.0, 10801.0, 0.0, -1.0, NAN, INFINITY, None], i),
            _cycle([0.001, 0.0015, -0.004, 0.0, NAN, None], i),
        )
        for i in range(60)
    ],
    "service_dependencies": [
        (
            f"odd-{i}",
            sli,
            _cycle(
                [
                    [f"odd-{(i + 1) % 6}", None, ""],
                    [f"odd-{i}", "elsewhere", "elsewhere"],
                    None,
                ],
                i + j,
            ),
        )
        for i in range(6)
        for j, sli in enumerate(
            ["data_freshness", "transformation_latency", "cost_per_record"]
        )
    ],
    "ops_reports": [_make_review(i) for i in range(48)],
    "prompt_requests": [
        (-1 - i, "odd", NOW - timedelta(seconds=i // 4), text, None, None, None)
        for i, text in enumerate(
            5
            * [
                "　\n",
                None,
                ' ÉLSMARK "stages"\nORVANE COAST ',
                "federal team loss",
                "x",
            ]
        )
    ],
    "prompt_model_replies": [
        (-1 - i, None, _cycle(["ok", "ok", "ok", None], i), _cycle(MODEL_RESPONSES, i))
        for i in range(30)
    ],
}
