"""Registry for plugins that are resolved by name at runtime."""

from __future__ import annotations

import pkgutil
from typing import Generic, TypeVar

from keyloom.errors import UnknownPlugin

Plugin = TypeVar("Plugin")


class Registry(Generic[Plugin]):
    """Registry for one kind of plugin. Names like ``package.module:attribute`` are imported without registration."""

    def __init__(self, kind: str):
        self._kind = kind
        self._plugins: dict[str, Plugin] = {}

    def register(self, name: str, plugin: Plugin) -> Plugin:
        self._plugins[name] = plugin
        return plugin

    def names(self) -> list[str]:
        return sorted(self._plugins)

    def get(self, name: str) -> Plugin:
        if name in self._plugins:
            return self._plugins[name]
        if ":" not in name:
            raise UnknownPlugin(
                f"unknown {self._kind} {name!r}; known: {', '.join(self.names())}"
            )
        try:
            return pkgutil.resolve_name(name)
        except (ImportError, AttributeError, ValueError) as error:
            raise UnknownPlugin(
                f"cannot import {self._kind} {name!r}: {error}"
            ) from error
