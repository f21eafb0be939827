-- uses: file_lines
-- Every record line with its feed columns as text, and why it cannot be typed, if it cannot.
WITH bound AS (
  SELECT line.file_id, line.line_no, coalesce(len(line.fields) = len(names), false) AS fits,
         nullif(line.fields[list_position(names, 'closecontact')], '') AS closecontact,
         nullif(line.fields[list_position(names, 'confirmation')], '') AS confirmation,
         nullif(line.fields[list_position(names, 'probable')], '') AS probable,
         nullif(line.fields[list_position(names, 'suspect')], '') AS suspect,
         nullif(line.fields[list_position(names, 'closecontact_dikarantina')], '') AS closecontact_dikarantina,
         nullif(line.fields[list_position(names, 'closecontact_discarded')], '') AS closecontact_discarded,
         nullif(line.fields[list_position(names, 'closecontact_meninggal')], '') AS closecontact_meninggal,
         nullif(line.fields[list_position(names, 'confirmation_a')], '') AS confirmation_a,
         nullif(line.fields[list_position(names, 'confirmation_b')], '') AS confirmation_b,
         nullif(line.fields[list_position(names, 'kode_kab')], '') AS kode_kab,
         nullif(line.fields[list_position(names, 'kode_prov')], '') AS kode_prov,
         nullif(line.fields[list_position(names, 'nama_kab')], '') AS nama_kab,
         nullif(line.fields[list_position(names, 'nama_prov')], '') AS nama_prov,
         nullif(line.fields[list_position(names, 'probable_diisolasi')], '') AS probable_diisolasi,
         nullif(line.fields[list_position(names, 'probable_discarded')], '') AS probable_discarded,
         nullif(line.fields[list_position(names, 'probable_meninggal')], '') AS probable_meninggal,
         nullif(line.fields[list_position(names, 'suspect_diisolasi')], '') AS suspect_diisolasi,
         nullif(line.fields[list_position(names, 'suspect_discarded')], '') AS suspect_discarded,
         nullif(line.fields[list_position(names, 'suspect_meninggal')], '') AS suspect_meninggal,
         nullif(line.fields[list_position(names, 'tanggal')], '') AS tanggal
  FROM file_lines AS line
  JOIN (SELECT file_id, [lower(f) FOR f IN fields] AS names FROM file_lines WHERE line_no = 1) USING (file_id)
  WHERE line.line_no > 1 AND line.line <> ''
), listed AS (
  SELECT *, list_value(*COLUMNS('^(closecontact|confirmation|probable|suspect|kode)')) AS numbers FROM bound
)
SELECT * EXCLUDE (fits, numbers),
       CASE WHEN NOT fits THEN 'field_count'
            WHEN list_bool_or([
              NOT regexp_full_match(n, '-?[0-9]+(\.0+)?') OR try_cast(string_split(n, '.')[1] AS BIGINT) IS NULL
              FOR n IN numbers IF n IS NOT NULL
            ]) THEN 'bad_number' END AS fault
FROM listed
