"""The cache that a Python worker reuses across texts stays bounded in size."""

from sirenlake.llm.tasks import BoundedCache


def test_cache_computes_each_short_key_once_within_limit():
    computed_keys = []
    keys = [str(i) for i in range(100)]
    cache = BoundedCache(computed_keys.append, limit=100)
    for key in keys * 2:
        assert cache[key] is None
    assert computed_keys == keys


def test_long_keys_use_more_cache_capacity():
    cache = BoundedCache(str.upper, limit=1000)
    for i in range(1000):
        key = f"word{i:04}" * 200
        assert cache[key] == key.upper() and len(cache) <= 10
