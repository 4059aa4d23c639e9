-- The forms that times and numbers held as text must have.
SELECT
    ' *\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)? *' AS time_form,
    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_form
