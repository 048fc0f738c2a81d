-- uses: conversion_daily
SELECT * FROM conversion_daily
