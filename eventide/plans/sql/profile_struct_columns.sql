SELECT rowkey,
       map_from_entries(list_filter([
         {'key': 'family1:q1', 'value': family1.q1},
         {'key': 'family2:q2', 'value': family2.q2},
         {'key': 'family2:q3', 'value': family2.q3}], lambda e: e.value IS NOT NULL)) AS cells,
       {'name': family1.q1, 'city': family2.q2} AS profile
FROM wide_rows
