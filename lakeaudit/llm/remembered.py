"""A bounded memory for values computed again and again from short strings."""

MOST = 60_000
LONGEST = 48


class Remembered(dict):
    """Results of a function by its argument; those unused for long are forgotten."""

    def __init__(self, function, most: int = MOST):
        self._function, self._older, self._most = function, {}, most

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        if len(key) <= LONGEST:
            if len(self) >= self._most:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value
