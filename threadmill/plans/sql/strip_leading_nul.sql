SELECT path, line_no, strlen(regexp_extract(line, '^\x00*'))::INTEGER AS leading_nuls,
    regexp_replace(line, '^\x00+', '') AS line
FROM dump_lines
