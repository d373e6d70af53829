"""Report configuration and the date window.

Every business rule the report filters on is a field of :class:`ReportConfig`,
so the same jobs can serve another platform, campaign set or course catalogue
by passing a different config. :class:`ReportWindow` is the one run-time
parameter: an inclusive pair of dates inside one calendar month.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive date range of one report run.

    Both days must fall in the same calendar month and year. A start after
    the end is allowed: it selects nothing and the report is a lone TOTAL row.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if (self.start.year, self.start.month) != (self.end.year, self.end.month):
            raise ValueError(
                f"window {self.start}..{self.end} spans two calendar months; "
                "both days must share a month and year"
            )

    @property
    def month_start(self) -> date:
        return self.start.replace(day=1)

    @property
    def month_end(self) -> date:
        last = calendar.monthrange(self.start.year, self.start.month)[1]
        return self.start.replace(day=last)

    @classmethod
    def whole_month(cls, year: int, month: int) -> ReportWindow:
        last = calendar.monthrange(year, month)[1]
        return cls(date(year, month, 1), date(year, month, last))

    @classmethod
    def from_typed(cls, month: str, year: str | int, first_day: str | int,
                   last_day: str | int) -> ReportWindow:
        """Build a window from typed arguments: a full English month name in any
        case (outer spaces ignored), a year and two day numbers.

        Blank arguments, unknown months and impossible days raise ``ValueError``.
        """
        parts = {"month": month, "year": year, "first day": first_day, "last day": last_day}
        for name, value in parts.items():
            if value is None or str(value).strip() == "":
                raise ValueError(f"{name} is blank")
        names = {n.lower(): i for i, n in enumerate(calendar.month_name) if n}
        key = str(month).strip().lower()
        if key not in names:
            raise ValueError(f"unknown month {month!r}")
        y, m = int(str(year).strip()), names[key]
        return cls(date(y, m, int(str(first_day).strip())), date(y, m, int(str(last_day).strip())))

    def previous_month_same_days(self) -> ReportWindow:
        """The same day numbers in the month before, each clipped to its last day."""
        prev_last = self.month_start - timedelta(days=1)
        days = calendar.monthrange(prev_last.year, prev_last.month)[1]
        return ReportWindow(
            prev_last.replace(day=min(self.start.day, days)),
            prev_last.replace(day=min(self.end.day, days)),
        )

    def utc_bounds(self, tz: str) -> tuple[datetime, datetime]:
        """Half-open UTC bounds ``[lo, hi)`` of the window's local calendar days.

        A zone-less UTC timestamp ``ts`` falls on a local day in the window
        exactly when ``lo <= ts < hi``. Comparing the raw column with two
        constants keeps the filter pushable to the Parquet scan.
        """
        zone = ZoneInfo(tz)
        lo = datetime.combine(self.start, time(), zone).astimezone(timezone.utc)
        hi = datetime.combine(self.end + timedelta(days=1), time(), zone).astimezone(timezone.utc)
        return lo.replace(tzinfo=None), hi.replace(tzinfo=None)


# The standing report window used when a job is run without one.
DEFAULT_WINDOW = ReportWindow(date(2026, 6, 2), date(2026, 6, 29))


@dataclass(frozen=True)
class ReportConfig:
    """Business rules of the per-ad funnel report."""

    # Ad delivery in scope: one platform and its campaigns, matched exactly.
    platform: str = "SocialAds"
    campaigns: tuple[str, ...] = (
        "Data Course Launch",
        "Data-Course-Retarget",
        "Data Generalist",
        "Data-Generalist",
        "Data-Job-Titles-Set2",
        "Data-eng-apr",
    )
    # Paid sources: lower-cased, untrimmed utm_source values.
    paid_sources: tuple[str, ...] = ("social_ads", "sa")
    # Local calendar of inbound forms and applications.
    local_tz: str = "Asia/Kolkata"
    # Signups of one course page.
    signup_course_slug: str = "data-generalist-course"
    signup_marketing_slug: str = "data-generalist-signup"
    # Inbound form placements (from_source, exact; the misspelt one is real).
    inbound_placements: tuple[str, ...] = (
        "hero_see_programs",
        "hero_apply_now",
        "pricing_callback",
        "curriculum_v1",
        "curriculum_v2",
        "brochure_v1",
        "brochure_mobile",
        "mentor_connect",
        "nav_callback",
        "course_details_bottom",
        "downlod_guide_v2",
        "projects_showcase",
    )
    # Inbound qualified lead: stripped expertise label and excluded experience.
    inbound_icp_expertise: str = "Software Builders"
    inbound_excluded_experience: tuple[str, ...] = ("Not employed (Student)",)
    # Applications: course slugs and the qualified-lead rule.
    application_courses: tuple[str, ...] = ("data-eng-course", "data-generalist-course")
    application_icp_expertise: str = "Data Engineering"
    application_excluded_experience: tuple[str, ...] = ("0 yrs (College)", "0 yrs (School)")
    application_excluded_role: str = "Student"
    # Enrollment tracks: (short name used in column names, course_enrolled value).
    tracks: tuple[tuple[str, str], ...] = (("eng", "Data Eng Track"), ("gen", "Data Generalist Track"))
    # Assignment: events while at the lead stage, to a rostered owner.
    assignment_events: tuple[str, ...] = ("LeadAssigned", "StageChange")
    lead_stage: str = "Lead"
    roster_role: str = "Sales"
    roster_course: str = "Data Programs"
    # Sales funnel stages reached by stage-change events.
    stage_event: str = "StageChange"
    stages: tuple[str, str, str] = ("Prospect", "Session Scheduled", "Session Done")

    @property
    def track_courses(self) -> tuple[str, ...]:
        return tuple(course for _, course in self.tracks)


DEFAULT_CONFIG = ReportConfig()
