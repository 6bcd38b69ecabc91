"""Model providers: the protocol, a registry, and shipping provider code to executors.

A provider is anything with ``generate(model, prompt) -> str | None``. Jobs never hold a live
client on the driver: the registry keeps a *factory*, a picklable zero-argument callable that each
task calls once to build its own client. A provider may come with a catalog (a DataFrame of
``name`` and ``supported_generation_methods``); requests to such a provider are resolved against
it before any call, and requests to a provider without one keep their requested model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


class Provider(Protocol):
    """A model client: ``generate`` returns the reply text, ``None`` for no text, or raises."""

    def generate(self, model: str, prompt: str) -> str | None: ...


@dataclass(frozen=True)
class ProviderSpec:
    """A registered provider: the factory each task calls for its client, and its catalog if any."""

    factory: Callable[[], Provider]
    catalog: DataFrame | None = None


class ProviderRegistry:
    """Named providers. Registering a name again replaces the earlier entry."""

    def __init__(self) -> None:
        self._specs: dict[str, ProviderSpec] = {}

    def register(self, name: str, factory: Callable[[], Provider], catalog: DataFrame | None = None) -> None:
        """Register ``factory`` (and its model catalog) under ``name``, replacing any earlier entry."""
        self._specs.pop(name, None)
        self._specs[name] = ProviderSpec(factory, catalog)

    def names(self) -> list[str]:
        """Registered names in registration order."""
        return list(self._specs)

    def get(self, name: str) -> ProviderSpec:
        """The entry registered as ``name``; an unknown name raises and lists the registered ones."""
        if name not in self._specs:
            raise RuntimeError(f"Provider '{name}' not found. Registered: {self.names()}")
        return self._specs[name]
