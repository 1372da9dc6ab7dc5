"""Pure-Python reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def connected_components(
    pairs: Iterable[tuple[int, Hashable | None]],
) -> dict[int, set[int]]:
    """Map each entity to its component, linking (entity, value) pairs that share a non-null value."""
    components, first_entity_by_value = {}, {}
    for entity, value in pairs:
        current = components.setdefault(entity, {entity})
        linked = (
            current
            if value is None
            else components[first_entity_by_value.setdefault(value, entity)]
        )
        if linked is not current:
            linked |= current
            components.update(dict.fromkeys(current, linked))
    return components
