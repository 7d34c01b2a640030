"""Clients that fetch one source's full history. They run on executors."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from importlib.util import find_spec
from urllib.parse import quote
from urllib.request import urlopen

from troylake.schemas import QUOTES, SERIES

# Maps yfinance history columns to bar fields.
_YFINANCE_FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
    "Capital Gains": "capital_gains",
}
# Common column names for the unit and observation status in statistical agencies' datasets.
_UNIT_COLUMNS = ("unit", "unit_measure")
_FLAG_COLUMNS = ("obs_status", "obs_flag")


@dataclass(frozen=True)
class ProviderResponse:
    """A source's history as dicts of bar or point fields. Missing fields are treated as null."""

    entries: list[dict] | None
    unit_label: str | None = None


# Takes a provider name and a source ID; raises if the request fails.
Client = Callable[[str, str], ProviderResponse]


@dataclass(frozen=True)
class JsonClient:
    """Reads ``{"entries": [...], "unit_label": ...}`` from an HTTP(S) or file URL.

    ``{provider}`` and ``{source_id}`` in the template are replaced with percent-encoded values.
    """

    url_template: str
    timeout_seconds: float = 30

    def __call__(self, provider: str, source_id: str) -> ProviderResponse:
        url = self.url_template.format(
            provider=quote(provider, safe=""), source_id=quote(source_id, safe="")
        )
        with urlopen(url, timeout=self.timeout_seconds) as response:
            payload = json.load(response)
        return ProviderResponse(payload["entries"], payload.get("unit_label"))


def public_clients() -> dict[str, Client]:
    """Return the Yahoo Finance and DBnomics clients, keyed by feed kind name."""
    if not (find_spec("yfinance") and find_spec("dbnomics")):
        raise ModuleNotFoundError(
            "Live fetching needs optional packages: install troylake[live]"
        )
    return {QUOTES.name: yfinance_client, SERIES.name: dbnomics_client}


def yfinance_client(provider: str, source_id: str) -> ProviderResponse:
    """Fetch a ticker's daily bars using the optional ``yfinance`` package."""
    import yfinance

    history = yfinance.Ticker(source_id).history(period="max")
    bars = history.rename(columns=_YFINANCE_FIELDS).assign(
        date_text=history.index.astype(str)
    )
    return ProviderResponse(_to_records(bars))


def dbnomics_client(provider: str, source_id: str) -> ProviderResponse:
    """Fetch an ``agency/dataset/code`` series using the optional ``dbnomics`` package."""
    import dbnomics

    pdf = dbnomics.fetch_series(source_id)
    if pdf is None or pdf.empty:
        return ProviderResponse([])
    text_cols = {str(name).lower(): pdf[name].astype("string") for name in pdf.columns}
    flags = {"obs_flag": text_cols[name] for name in _FLAG_COLUMNS if name in text_cols}
    units = (
        unit
        for name in _UNIT_COLUMNS
        if name in text_cols
        for unit in text_cols[name].dropna()
    )
    points = pdf[[]].assign(
        date_text=text_cols["period"], obs_value=pdf["value"], **flags
    )
    return ProviderResponse(_to_records(points), next(units, None))


def _to_records(pdf) -> list[dict]:
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")
