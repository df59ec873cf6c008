-- One row with the names of the 139 features, in order.
SELECT
    ['claimstruncated'] || ['age' || a FOR a IN range(5, 90, 10)]
    || ['agemiss', 'sexmale', 'sexfemale', 'sexmiss', 'no_claims', 'no_providers', 'no_vendors',
        'no_pcps', 'no_placesvcs', 'no_specialities', 'no_primaryconditiongroups',
        'no_proceduregroups']
    || ['paydelay_' || s FOR s IN ['max', 'min', 'ave', 'stdev']]
    || ['los_' || s FOR s IN ['max', 'min', 'ave', 'stdev']]
    || ['los_tot_' || s FOR s IN ['unknown', 'supressed', 'known']]
    || ['dsfs_' || s FOR s IN ['max', 'min', 'range', 'ave', 'stdev']]
    || ['charlsonindexi_' || s FOR s IN ['max', 'min', 'ave', 'range', 'stdev']]
    || ['pcg' || n FOR n IN generate_series(1, 46)] || ['sp' || n FOR n IN generate_series(1, 13)]
    || ['pg' || n FOR n IN generate_series(1, 18)] || ['ps' || n FOR n IN generate_series(1, 9)]
    || ['drugcount_' || s FOR s IN ['max', 'min', 'ave', 'months']]
    || ['labcount_' || s FOR s IN ['max', 'min', 'ave', 'months']]
    || ['labnull', 'drugnull'] AS names
