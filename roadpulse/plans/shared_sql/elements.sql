-- The elements of a JSON list with their positions; one null element if there are none.
if(coalesce(json_array_length(<list>), 0) = 0, [NULL],
   list_transform(json_extract(<list>, '$[*]'), lambda element, n: {place: (n - 1)::INT, element: element}))
