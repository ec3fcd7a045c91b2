WITH spellings AS (
    SELECT source, rawHeader, count(DISTINCT file_path) AS files
    FROM (SELECT source, file_path, unnest(header) AS rawHeader FROM csv_headers)
    WHERE rawHeader <> ''
    GROUP BY ALL
), tokens AS (
    SELECT *, list_transform(regexp_extract_all(rawHeader, '[A-Za-z0-9]+'),
                             lambda t: if(t <> lower(t) AND t <> upper(t), t, lower(t))) AS words
    FROM spellings
), named AS (
    SELECT *, if(len(words) = 0, trim(rawHeader, ' '),
                 if(rawHeader[1] = '_', '_', '') || array_to_string(list_transform(
                     words, lambda w, i: if(i = 1, lower(w[1]), upper(w[1])) || w[2:]), '')
              ) AS standardName
    FROM tokens
)
SELECT source, rawHeader, standardName,
       CASE WHEN source = 'titles' THEN standardName
            WHEN lower(standardName) IN ('releaseyear', 'year', 'startyear') THEN 'releaseYear'
            WHEN lower(standardName) IN ('imdbrating', 'rating', 'averagerating') THEN 'imdbRating'
            WHEN lower(standardName) IN ('imdbvotes', 'numvotes', 'votes') THEN 'imdbVotes'
            WHEN lower(standardName) IN ('runtimeminutes', 'runtime', 'runtimemin')
                THEN 'runtimeMinutes'
            WHEN lower(standardName) IN ('agecertification', 'certificate', 'certification')
                THEN 'ageCertification'
            ELSE standardName END AS canonicalName,
       files
FROM named
