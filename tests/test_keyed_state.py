"""State by key between micro-batches, with a processor and rows made up for the test."""

from ordertide.streaming.keyed import each_key


def test_batches_read_the_slots_they_need_and_store_what_changed(spark, scratch):
    class Tens:
        """Counts rows by tens, and puts out which tens it was given."""

        def init(self, state):
            self._state = state

        def handleInputRows(self, key, rows, timers):
            given = sorted(slot for (slot,) in self._state.keys())
            for row in rows:
                ten = (row.at // 10 * 10,)
                self._state.updateValue(ten, (self._state.getValue(ten) or 0) + 1)
            yield key[0], str(given), sum(self._state.getValue(ten) for ten in self._state.keys())

    found = []
    handle = lambda rows, batch_id: found.append(sorted(tuple(row) for row in rows.collect()))
    count = each_key(Tens(), "name", "name string, given string, rows long", scratch, handle, since="at")
    batches = [[("a", 1), ("a", 12), ("a", 25), ("b", 5)], [("a", 21)], [("a", 11), ("b", 1)]]
    for number in (0, 1, 1, 2):  # the second batch runs again, as after a failure
        count(spark.createDataFrame(batches[number], "name string, at long"), number)
    assert found == [[("a", "[]", 3), ("b", "[]", 1)], [("a", "[20]", 2)], [("a", "[20]", 2)], [("a", "[10, 20]", 4), ("b", "[0]", 2)]]
    changed = spark.read.parquet(f"{scratch}/tier=0/first=1").select("name", "slot").collect()
    assert [tuple(row) for row in changed] == [("a", 20)]
