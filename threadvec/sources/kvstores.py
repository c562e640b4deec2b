"""Clients of key-value stores for publishing serving records.

``publish`` in ``threadvec.operators.serving`` calls a client factory on each
executor.  These are thin adapters for a bucket store with an HTTP-style client and for a
hash store; they need the store's client package on the executors.
"""

from __future__ import annotations


def bucket_client_factory(host: str, port: int = 8098):
    """Factory of bucket-store clients; needs the ``riak`` package on executors."""
    def make():
        import riak  # imported on the executor

        client = riak.RiakClient(host=host, http_port=port)

        class _Bucket:
            def put(self, bucket, key, value):
                client.bucket(bucket).new(key, data=value).store()

            def close(self):
                client.close()
        return _Bucket()
    return make


def hash_client_factory(host: str, port: int = 6379):
    """Factory of hash-store clients; needs the ``redis`` package on executors."""
    def make():
        import redis  # imported on the executor

        conn = redis.Redis(host=host, port=port)

        class _Hash:
            def hset(self, name, field, value):
                conn.hset(name, field, value)

            def close(self):
                conn.close()
        return _Hash()
    return make
